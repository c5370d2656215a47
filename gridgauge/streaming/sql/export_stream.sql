WITH {{samples}},
-- Each window sees its own copy of every series, marked by the window's number.
known AS (
    SELECT metric_name, w || ' ' || series AS series, contenedor, selected, t, max(sample_value) AS v,
           CASE metric_name WHEN 'container_memory_usage_bytes' THEN 'gauge'
                            WHEN 'container_cpu_usage_seconds_total' THEN 'counter' END AS kind
    FROM (SELECT *, t // 300000000 + unnest([0, 1]) AS w FROM labelled)
    WHERE selected AND isfinite(sample_value) AND received < w * 300000000 + 330000000
      AND w * 300000000 + 330000000 <= (SELECT max(received) FROM labelled)
    GROUP BY ALL
),
{{evaluated}},
usage AS (
    SELECT make_timestamp(tick * 1000000) AS instante, contenedor, 'memory_usage' AS metrica,
           sum(v) / 1048576 AS valor, 'MiB' AS unidad
    FROM gauges WHERE starts_with(series, (tick // 300) || ' ') GROUP BY ALL
    UNION ALL
    SELECT make_timestamp(tick * 1000000), contenedor, 'cpu_usage', sum(v) * 100, 'percent'
    FROM rates WHERE starts_with(series, (tick // 300) || ' ') GROUP BY ALL
)
SELECT {{window_of_instante}} AS window_name, * FROM usage
