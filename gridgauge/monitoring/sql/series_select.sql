WITH {{samples}}
SELECT metric_name, series, contenedor, count(*) AS n_rows, count(DISTINCT t) AS n_times,
       make_timestamp(min(t)) AS first_ts, make_timestamp(max(t)) AS last_ts
FROM labelled
WHERE selected
  AND metric_name IN ('container_memory_usage_bytes', 'container_cpu_usage_seconds_total')
GROUP BY ALL
