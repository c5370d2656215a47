WITH {{file_ranges}},
bounds AS (SELECT DISTINCT unnest([range_start, range_end]) AS from_at FROM file_ranges),
covered AS (
    SELECT from_at, ['missing', 'single', 'overlap'][least(count(file_name), 2) + 1] AS coverage
    FROM bounds LEFT JOIN file_ranges ON range_start <= from_at AND from_at < range_end
    GROUP BY from_at
),
turns AS (
    SELECT * FROM covered QUALIFY coverage IS DISTINCT FROM lag(coverage) OVER (ORDER BY from_at)
)
SELECT from_at, lead(from_at) OVER (ORDER BY from_at) AS until_at, coverage
FROM turns QUALIFY until_at IS NOT NULL
