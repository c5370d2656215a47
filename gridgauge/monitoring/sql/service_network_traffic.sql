WITH {{samples}},
known AS (
    SELECT *, 'counter' AS kind FROM samples
    WHERE selected AND regexp_full_match(metric_name, 'container_network_(receive|transmit)_bytes_total')
),
{{evaluated}}
SELECT make_timestamp(tick * 1000000) AS instante, contenedor,
       sum(v) FILTER (metric_name LIKE '%receive%') AS received_bytes_s,
       sum(v) FILTER (metric_name LIKE '%transmit%') AS sent_bytes_s
FROM rates GROUP BY ALL
