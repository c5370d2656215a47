WITH {{samples}},
newest AS (
    SELECT series, contenedor, max(t) AS t, arg_max(v, t) AS v FROM samples
    WHERE metric_name = 'container_memory_usage_bytes' GROUP BY ALL
)
SELECT contenedor, count(*) AS n_series, sum(v) / 1048576 AS memoria_mib,
       make_timestamp(max(t)) AS last_ts
FROM newest WHERE (SELECT max(t) FROM newest) - t < 300000000 GROUP BY contenedor
