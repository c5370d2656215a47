WITH {{readings}}
SELECT * FROM readings
WHERE fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
ORDER BY fecha
