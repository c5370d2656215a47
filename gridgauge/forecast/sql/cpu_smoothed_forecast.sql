WITH RECURSIVE {{points}},
minutes AS (
    SELECT contenedor, date_trunc('minute', instante) AS minute, avg(valor) AS y FROM cpu GROUP BY ALL
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY contenedor ORDER BY minute) AS i,
           count(*) OVER (PARTITION BY contenedor) AS n
    FROM minutes
),
states AS (
    SELECT contenedor, minute, i, n, y AS level, 0::DOUBLE AS trend FROM steps WHERE i = 1 AND n >= 5
    UNION ALL
    SELECT s.contenedor, s.minute, s.i, s.n, 0.3 * y + 0.7 * (level + trend),
           0.1 * (0.3 * y + 0.7 * (level + trend) - level) + 0.9 * trend
    FROM states JOIN steps s ON s.contenedor = states.contenedor AND s.i = states.i + 1
)
SELECT contenedor, minute + to_minutes(k) AS instante_prediccion,
       round(greatest(0, level + k * trend), 6) AS valor_predicho
FROM states, range(1, 16) AS ahead(k) WHERE i = n
