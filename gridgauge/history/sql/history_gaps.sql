WITH {{points}}
SELECT contenedor, metrica,
       lag(instante) OVER (PARTITION BY contenedor, metrica ORDER BY instante) AS gap_start,
       instante AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM points QUALIFY gap_end > gap_start + INTERVAL 60 SECOND
