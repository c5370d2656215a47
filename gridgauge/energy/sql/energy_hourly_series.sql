WITH {{readings}},
measured AS (
    SELECT idexcel, date_trunc('hour', fecha) AS hour_start, avg(consumo) AS consumo_medio,
           count(*) AS n_readings
    FROM current_readings WHERE consumo IS NOT NULL GROUP BY ALL
),
outages AS (
    SELECT *, lead(consumo_medio) OVER plant AS next_mean,
           date_diff('hour', hour_start, lead(hour_start) OVER plant) AS hours
    FROM measured WINDOW plant AS (PARTITION BY idexcel ORDER BY hour_start)
    QUALIFY hours <= 24
)
SELECT * FROM measured
UNION ALL
SELECT idexcel, hour_start + to_hours(k), consumo_medio + (next_mean - consumo_medio) * k / hours, 0
FROM (SELECT *, unnest(range(1, hours)) AS k FROM outages)
