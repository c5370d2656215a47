WITH {{delivered}}
SELECT (SELECT coalesce(max(id), 0) FROM energy_readings)
           + row_number() OVER (ORDER BY file_name, line_no) AS id,
       fecha, consumo, generacion, hora_dia, idexcel
FROM delivered WHERE accepted
