SELECT 'energiadb_hive' AS database_name, 'generacion_energia_mysql' AS table_name,
       'consumo,fecha,generacion,hora_dia,id,idexcel' AS column_names,
       count(*) AS n_rows, make_timestamp(epoch_us(max(fecha))) AS latest
FROM energy_readings
UNION ALL
SELECT 'metricas_hive', 'metricas_contenedores', 'instante,contenedor,metrica,valor,unidad',
       count(*), make_timestamp(epoch_us(max(instante)))
FROM metric_history
UNION ALL
SELECT 'metricas_hive', 'predicciones_cpu',
       'generado_en,instante_prediccion,contenedor,metrica,valor_predicho,unidad,modelo,'
           || 'pendiente_pct_min',
       count(*), make_timestamp(epoch_us(max(generado_en)))
FROM stored_forecasts
