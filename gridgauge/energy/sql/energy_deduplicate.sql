WITH {{readings}}
SELECT *, count(*) OVER versions AS n_versions FROM readings
WHERE idexcel IS NOT NULL AND fecha IS NOT NULL
WINDOW versions AS (PARTITION BY idexcel, fecha)
QUALIFY id = max(id) OVER versions
UNION ALL
SELECT *, 1 FROM readings WHERE idexcel IS NULL OR fecha IS NULL
