file_ranges AS (
    SELECT file_name, try_strptime(file_name[10:25], '%Y%m%dT%H%M%SZ') AS range_start,
           try_strptime(file_name[27:42], '%Y%m%dT%H%M%SZ') AS range_end
    FROM (SELECT DISTINCT file_name FROM metric_history)
    WHERE range_start < range_end AND file_name
        = strftime(range_start, 'metricas_%Y%m%dT%H%M%SZ_') || strftime(range_end, '%Y%m%dT%H%M%SZ.csv')
)
