WITH {{points}},
training AS (SELECT * FROM cpu),
{{lines}}
SELECT *, {{class_of_slope}} AS tendencia
FROM (SELECT contenedor, n_points, last_at, round(slope, 8) AS slope FROM lines)
