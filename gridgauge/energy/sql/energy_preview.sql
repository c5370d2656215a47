WITH {{readings}}
SELECT * FROM readings ORDER BY id LIMIT 10
