WITH {{points}},
means AS (
    SELECT date_trunc('minute', instante) AS minute_start, metrica, contenedor, avg(valor) AS mean
    FROM points WHERE metrica IN ('cpu_usage', 'memory_usage') GROUP BY ALL
)
SELECT minute_start, metrica, count(*) AS n_containers, sum(mean) AS valor_total,
       max(mean) AS valor_mayor
FROM means GROUP BY ALL
