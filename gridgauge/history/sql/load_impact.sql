WITH {{points}},
near AS (
    SELECT load_id, contenedor, metrica, valor, epoch_us(instante) - epoch_us(momento_carga) AS since
    FROM points, load_moments WHERE since >= -900000000 AND since < 900000000
)
SELECT load_id, contenedor, metrica,
       count(*) FILTER (since < 0) AS n_antes, count(*) FILTER (since >= 0) AS n_despues,
       avg(valor) FILTER (since < 0) AS medio_antes, avg(valor) FILTER (since >= 0) AS medio_despues,
       max(valor) FILTER (since < 0) AS maximo_antes, max(valor) FILTER (since >= 0) AS maximo_despues,
       medio_despues - medio_antes AS cambio
FROM near GROUP BY load_id, contenedor, metrica
