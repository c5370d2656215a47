WITH {{points}}
SELECT bucket_seconds, time_bucket(to_seconds(bucket_seconds), instante) AS bucket_start,
       contenedor, metrica, count(*) AS n_points, min(valor) AS valor_minimo,
       avg(valor) AS valor_medio, max(valor) AS valor_maximo, arg_max(valor, instante) AS valor_ultimo
FROM (SELECT *, unnest([60, 3600, 86400]) AS bucket_seconds FROM points) GROUP BY ALL
