WITH sums AS (
    SELECT hora_dia,
           (sum(consumo) * 10000000)::HUGEINT AS c, count(consumo) AS nc,
           (sum(generacion) * 10000000)::HUGEINT AS g, count(generacion) AS ng
    FROM energy_readings GROUP BY hora_dia
)
SELECT hora_dia,
       ((sign(c) * ((2 * abs(c) + nc) // (2 * nc)))::BIGINT * 0.0000001)::DECIMAL(14, 7)
           AS consumo_medio,
       ((sign(g) * ((2 * abs(g) + ng) // (2 * ng)))::BIGINT * 0.0000001)::DECIMAL(14, 7)
           AS generacion_media
FROM sums ORDER BY hora_dia NULLS FIRST
