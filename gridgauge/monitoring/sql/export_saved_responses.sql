WITH {{tries}},
chosen AS (
    SELECT * FROM tries WHERE good
    QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY exporter_id, range_start, range_end)
)
SELECT exporter_id, window_name, instante, contenedor, metrica, valor, unidad
FROM chosen
JOIN answered USING (exporter_id, range_start, range_end, attempt_no)
JOIN pairs USING (response_id)
WHERE instante IS NOT NULL
