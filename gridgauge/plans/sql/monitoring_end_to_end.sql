WITH {{usage}},
training AS (SELECT * FROM usage JOIN closed ON tick < closed_until WHERE metrica = 'cpu_usage'),
run_time AS (SELECT make_timestamp(closed_until * 1000000) AS generado_en FROM closed),
{{run}}
SELECT contenedor, n_points, round(min(valor_predicho), 3) AS cpu_min_predicha,
       round(avg(valor_predicho), 3) AS cpu_media_predicha,
       round(max(valor_predicho), 3) AS cpu_max_predicha,
       round(slope, 5) AS variacion_cpu_por_minuto, {{class_of_slope}} AS tendencia_futura
FROM (SELECT contenedor, n_points, valor_predicho, pendiente_pct_min AS slope
      FROM run JOIN lines USING (contenedor))
GROUP BY contenedor, n_points, slope
