WITH {{points}},
{{forecasts}},
training AS (SELECT * FROM cpu),
run_time AS (SELECT max(generado_en) AS generado_en FROM forecasts),
{{run}}
SELECT * FROM forecasts ANTI JOIN run_time USING (generado_en)
UNION ALL
SELECT * FROM run
