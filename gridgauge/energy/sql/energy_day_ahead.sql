WITH {{readings}},
hours AS (
    SELECT idexcel, max(fecha)::DATE AS last_day, unnest(range(24)) AS h
    FROM current_readings GROUP BY idexcel
)
SELECT hours.idexcel, last_day + to_hours(24 + h) AS hour_start,
       CASE WHEN avg(consumo) < 0 THEN 0 ELSE avg(consumo) END AS consumo_previsto,
       CASE WHEN avg(generacion) < 0 THEN 0 ELSE avg(generacion) END AS generacion_prevista
FROM hours LEFT JOIN current_readings r
    ON r.idexcel = hours.idexcel AND hour(fecha) = h AND fecha::DATE >= last_day - 13
GROUP BY ALL
