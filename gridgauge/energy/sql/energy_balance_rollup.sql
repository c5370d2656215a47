WITH {{readings}},
complete AS (
    SELECT *, date_trunc('month', fecha)::DATE AS month_start FROM current_readings
    WHERE consumo IS NOT NULL AND generacion IS NOT NULL
)
SELECT CASE WHEN idexcel IS NULL AND month_start IS NULL THEN 'total'
            WHEN idexcel IS NULL THEN 'month'
            WHEN month_start IS NULL THEN 'plant'
            ELSE 'plant_month' END AS grain,
       idexcel, month_start, count(*) AS n_readings,
       sum(consumo)::DECIMAL(20, 3) AS consumo_total,
       sum(generacion)::DECIMAL(20, 3) AS generacion_total,
       sum(greatest(generacion - consumo, 0))::DECIMAL(21, 3) AS surplus,
       sum(greatest(consumo - generacion, 0))::DECIMAL(21, 3) AS deficit
FROM complete GROUP BY CUBE (idexcel, month_start) HAVING count(*) > 0
