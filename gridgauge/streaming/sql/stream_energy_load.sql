WITH {{delivered}}
SELECT hora_dia, count(*) AS n_rows, sum(consumo)::DECIMAL(20, 3) AS consumo_total,
       sum(generacion)::DECIMAL(20, 3) AS generacion_total,
       avg(consumo) AS consumo_medio, avg(generacion) AS generacion_media
FROM delivered WHERE accepted GROUP BY hora_dia
