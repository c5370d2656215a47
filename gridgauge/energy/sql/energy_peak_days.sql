WITH {{readings}},
days AS (
    SELECT idexcel, fecha::DATE AS dia, sum(consumo)::DECIMAL(20, 3) AS consumo_total,
           count(*) AS n_readings, max(consumo) AS consumo_max,
           first(fecha ORDER BY consumo DESC, fecha) AS peak_at
    FROM current_readings WHERE consumo IS NOT NULL GROUP BY ALL
)
SELECT idexcel,
       (row_number() OVER (PARTITION BY idexcel ORDER BY consumo_total DESC, dia))::INTEGER AS place,
       * EXCLUDE (idexcel)
FROM days QUALIFY place <= 3
