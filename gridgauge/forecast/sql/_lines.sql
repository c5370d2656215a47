lines AS (
    SELECT contenedor, count(*) AS n_points, min(instante) AS first_at, max(instante) AS last_at,
           regr_intercept(valor, x) AS intercept, regr_slope(valor, x) AS slope
    FROM (SELECT *, epoch(instante - min(instante) OVER (PARTITION BY contenedor)) / 60 AS x
          FROM training)
    GROUP BY contenedor HAVING count(*) >= 5
)
