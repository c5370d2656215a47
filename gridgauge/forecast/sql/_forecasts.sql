forecasts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(generado_en)) AS generado_en,
                      make_timestamp(epoch_us(instante_prediccion)) AS instante_prediccion)
    FROM stored_forecasts
),
latest_run AS (SELECT * FROM forecasts QUALIFY generado_en = max(generado_en) OVER ())
