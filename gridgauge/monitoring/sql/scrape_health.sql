WITH {{samples}},
moments AS (
    SELECT coalesce(nullif(label_map['instance'], ''), 'desconocido') AS scraped_host,
           metric_name, series, t, count(*) AS n_rows,
           count(DISTINCT sample_value) FILTER (isfinite(sample_value)) AS n_values
    FROM labelled GROUP BY ALL
),
spaced AS (
    SELECT *, t - lag(t) OVER (PARTITION BY metric_name, series, n_values > 0 ORDER BY t) AS pause
    FROM moments
)
SELECT scraped_host, sum(n_rows)::BIGINT AS n_rows, count(DISTINCT (metric_name, series)) AS n_series,
       count(*) AS n_samples, count(*) FILTER (n_values = 0) AS n_unusable,
       count(*) FILTER (n_values > 1) AS n_conflicts,
       count(*) FILTER (n_values > 0 AND pause >= 60000000) AS n_gaps
FROM spaced GROUP BY scraped_host
