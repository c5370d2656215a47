WITH moments AS (
    SELECT label_map['id'] AS container_id, epoch_us(ts) AS t, count(*) AS n
    FROM container_samples WHERE container_id <> '' GROUP BY ALL
),
spaced AS (SELECT *, t - lag(t) OVER (PARTITION BY container_id ORDER BY t) AS pause FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY container_id ORDER BY t) AS run
    FROM spaced
)
SELECT container_id, make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS ended_at,
       sum(n)::BIGINT AS n_rows
FROM numbered GROUP BY container_id, run
