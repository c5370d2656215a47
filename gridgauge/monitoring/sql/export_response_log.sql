WITH {{tries}}
SELECT exporter_id, window_name, if(bool_or(good), 'written', 'empty') AS outcome
FROM tries GROUP BY ALL
