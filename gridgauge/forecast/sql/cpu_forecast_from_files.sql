WITH {{folder}},
training AS (SELECT * FROM folder_points WHERE metrica = 'cpu_usage'),
run_time AS (SELECT TIMESTAMP '2026-05-24 00:10:00' AS generado_en),
{{run}}
SELECT * FROM run
