WITH {{points}},
training AS (SELECT * FROM points WHERE metrica = 'memory_usage'),
{{lines}}
SELECT contenedor, n_points, last_at, round(slope, 8) AS slope_mib_min,
       greatest(0, intercept + slope * epoch(last_at - first_at) / 60) AS fitted_mib,
       CASE WHEN fitted_mib >= 2048 THEN 0 WHEN slope > 0.01 THEN (2048 - fitted_mib) / slope END
           AS minutes_to_limit
FROM lines
