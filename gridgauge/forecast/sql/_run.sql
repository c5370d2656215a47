{{lines}},
run AS (
    SELECT generado_en, greatest(last_at, generado_en) + to_minutes(k) AS instante_prediccion,
           contenedor, 'cpu_usage' AS metrica,
           round(greatest(0, intercept + slope * epoch(instante_prediccion - first_at) / 60), 6)
               AS valor_predicho,
           'percent' AS unidad, 'regresion_lineal_r' AS modelo, round(slope, 8) AS pendiente_pct_min
    FROM lines, run_time, range(1, 16) AS steps(k) WHERE generado_en IS NOT NULL
)
