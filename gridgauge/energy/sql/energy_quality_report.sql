WITH {{readings}}
SELECT idexcel, count(*) AS n_rows,
       count(*) - count(fecha) AS n_no_time,
       count(*) - count(consumo + generacion) AS n_incomplete,
       count(*) FILTER (least(consumo, generacion) < 0) AS n_negative,
       count(*) - count(*) FILTER (
           hora_dia BETWEEN 0 AND 23 AND hora_dia = coalesce(hour(fecha), hora_dia)
       ) AS n_bad_hour,
       count(fecha) - count(DISTINCT fecha) AS n_repeats,
       min(fecha) AS first_at, max(fecha) AS last_at
FROM readings GROUP BY idexcel
