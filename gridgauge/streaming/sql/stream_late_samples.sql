WITH {{samples}}
SELECT make_timestamp(t // 300000000 * 300000000) AS window_start, contenedor, count(*) AS n_rows,
       count(*) FILTER (received >= t // 300000000 * 300000000 + 330000000) AS n_late,
       floor(max(received - t) / 1000)::BIGINT AS max_delay_ms
FROM labelled GROUP BY ALL
