WITH {{points}},
peaks AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, instante) AS window_start, contenedor,
           max(valor) AS cpu_max, avg(valor) AS cpu_mean
    FROM cpu GROUP BY ALL
)
SELECT window_start,
       (rank() OVER (PARTITION BY window_start ORDER BY cpu_max DESC, contenedor))::INTEGER AS place,
       contenedor, cpu_max, cpu_mean
FROM peaks QUALIFY place <= 3
