history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(instante)) AS instante) FROM metric_history
),
usable AS (
    SELECT * FROM history
    WHERE instante IS NOT NULL AND contenedor IS NOT NULL AND metrica IS NOT NULL AND isfinite(valor)
),
points AS (
    SELECT *, count(*) OVER (PARTITION BY instante, contenedor, metrica) AS n_versions FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY instante, contenedor, metrica ORDER BY file_name DESC, line_id DESC
    ) = 1
),
cpu AS (SELECT * FROM points WHERE metrica = 'cpu_usage')
