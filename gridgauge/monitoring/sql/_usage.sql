{{samples}},
known AS (
    SELECT *, CASE metric_name WHEN 'container_memory_usage_bytes' THEN 'gauge'
                               WHEN 'container_cpu_usage_seconds_total' THEN 'counter' END AS kind
    FROM samples
),
{{evaluated}},
usage AS (
    SELECT tick, make_timestamp(tick * 1000000) AS instante, contenedor,
           'memory_usage' AS metrica, sum(v) / 1048576 AS valor, 'MiB' AS unidad
    FROM gauges WHERE selected GROUP BY ALL
    UNION ALL
    SELECT tick, make_timestamp(tick * 1000000), contenedor, 'cpu_usage', sum(v) * 100, 'percent'
    FROM rates WHERE selected GROUP BY ALL
),
closed AS (SELECT max(t) // 300000000 * 300 AS closed_until FROM labelled)
