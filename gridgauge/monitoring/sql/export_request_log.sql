WITH {{requests}}
SELECT request_id, requests.window_name,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN count(is_first) = 0 THEN 'empty'
            WHEN bool_or(is_first) THEN 'written' ELSE 'superseded' END AS outcome,
       reason, count(*) FILTER (is_first) AS n_rows
FROM requests LEFT JOIN requested USING (request_id)
GROUP BY request_id, requests.window_name, reason
