WITH {{points}},
{{forecasts}},
errors AS (
    SELECT generado_en, f.contenedor, instante_prediccion,
           max(valor_predicho) - arg_max(valor, instante) AS error
    FROM forecasts f LEFT JOIN cpu
        ON f.contenedor = cpu.contenedor AND instante <= instante_prediccion
       AND instante > instante_prediccion - INTERVAL 60 SECOND
    WHERE generado_en IS NOT NULL AND f.contenedor IS NOT NULL AND instante_prediccion IS NOT NULL
      AND isfinite(valor_predicho)
    GROUP BY ALL
)
SELECT generado_en, contenedor, count(*) AS n_predictions, count(error) AS n_scored,
       avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM errors GROUP BY ALL
