WITH {{points}},
tests AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, instante) AS cut_at FROM cpu),
timed AS (SELECT *, min(instante) OVER (PARTITION BY contenedor) AS first_at FROM cpu),
fits AS (
    SELECT contenedor, cut_at, first_at, count(*) AS n_train, arg_max(valor, instante) AS latest,
           regr_intercept(valor, epoch(instante - first_at)) AS intercept,
           regr_slope(valor, epoch(instante - first_at)) AS slope
    FROM (SELECT DISTINCT contenedor, cut_at FROM tests) JOIN timed USING (contenedor)
    WHERE instante < cut_at GROUP BY ALL HAVING count(*) >= 5
)
SELECT contenedor, cut_at, n_train, count(*) AS n_test,
       round(avg(abs(greatest(0, intercept + slope * epoch(instante - first_at)) - valor)), 6)
           AS line_mae,
       round(avg(abs(latest - valor)), 6) AS last_value_mae
FROM fits JOIN tests USING (contenedor, cut_at) GROUP BY ALL
