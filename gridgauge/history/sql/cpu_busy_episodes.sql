WITH {{points}},
marked AS (
    SELECT *, lag(valor) OVER service >= 100
                  AND instante <= lag(instante) OVER service + INTERVAL 60 SECOND AS continues
    FROM cpu WINDOW service AS (PARTITION BY contenedor ORDER BY instante)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY contenedor ORDER BY instante) AS episode
    FROM marked WHERE valor >= 100
)
SELECT contenedor, min(instante) AS started_at, max(instante) AS ended_at, count(*) AS n_points,
       avg(valor) AS cpu_mean, max(valor) AS cpu_max
FROM numbered GROUP BY contenedor, episode
