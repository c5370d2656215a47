WITH {{forecasts}},
runs AS (
    SELECT contenedor, generado_en,
           max(pendiente_pct_min) FILTER (isfinite(pendiente_pct_min)) AS slope,
           {{class_of_slope}} AS tendencia
    FROM forecasts WHERE contenedor IS NOT NULL AND generado_en IS NOT NULL
    GROUP BY contenedor, generado_en
)
SELECT *, lag(generado_en) OVER service AS previous_run, lag(slope) OVER service AS previous_slope,
       lag(tendencia) OVER service AS previous_tendencia
FROM runs WINDOW service AS (PARTITION BY contenedor ORDER BY generado_en)
QUALIFY tendencia <> previous_tendencia
