WITH {{points}}
SELECT instante::DATE AS dia, instante, contenedor, metrica, valor, unidad, file_name, n_versions
FROM points
