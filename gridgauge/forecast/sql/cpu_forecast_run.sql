WITH {{points}},
training AS (SELECT * FROM cpu),
run_time AS (SELECT TIMESTAMP '2026-05-24 00:10:00' AS generado_en),
{{run}}
SELECT * FROM run
