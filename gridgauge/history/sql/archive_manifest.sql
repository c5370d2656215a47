WITH {{points}},
{{file_ranges}}
SELECT file_name, range_start, range_end,
       coalesce(epoch(range_start) % 300 = 0 AND epoch(range_end - range_start) = 300, false)
           AS is_regular,
       count(*) AS n_rows, count(DISTINCT contenedor) AS n_containers,
       min(instante) AS first_at, max(instante) AS last_at
FROM history LEFT JOIN file_ranges USING (file_name) GROUP BY ALL
