WITH {{requests}}
SELECT * EXCLUDE (is_first) FROM requested WHERE is_first
