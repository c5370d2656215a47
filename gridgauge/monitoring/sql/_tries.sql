{{answers}},
tries AS (
    SELECT exporter_id, range_start, range_end, attempt_no,
           strftime(make_timestamp(epoch_us(range_start)), 'metricas_%Y%m%dT%H%M%SZ_')
               || strftime(make_timestamp(epoch_us(range_end)), '%Y%m%dT%H%M%SZ.csv') AS window_name,
           list_has_all(list(metrica), ['memory_usage', 'cpu_usage'])
               AND count(fault) = 0 AND count(instante) > 0 AS good
    FROM answered LEFT JOIN pairs USING (response_id)
    GROUP BY exporter_id, range_start, range_end, attempt_no
)
