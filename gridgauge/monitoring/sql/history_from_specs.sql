WITH {{samples}},
known AS (
    SELECT * FROM samples
    JOIN (SELECT DISTINCT metric_name, metric_kind AS kind FROM metric_specs) USING (metric_name)
),
{{evaluated}},
contributions AS (
    SELECT 'gauge' AS metric_kind, metric_name, contenedor, tick, v FROM gauges
    UNION ALL
    SELECT 'counter', metric_name, contenedor, tick, v FROM rates
)
SELECT make_timestamp(tick * 1000000) AS instante, contenedor, metrica, sum(v * factor) AS valor, unidad
FROM contributions JOIN metric_specs USING (metric_kind, metric_name)
WHERE tick % 15 = 0 GROUP BY ALL
