WITH {{points}}
SELECT time_bucket(INTERVAL 5 MINUTE, instante) AS window_start, contenedor, metrica,
       count(*) AS n_rows, avg(valor) AS valor_medio, max(valor) AS valor_maximo
FROM usable GROUP BY ALL
