WITH {{readings}},
{{delivered}},
latest AS (
    SELECT * FROM delivered WHERE accepted AND idexcel IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idexcel, fecha ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT idexcel, fecha, d.consumo, d.generacion, d.hora_dia,
       CASE WHEN t.id IS NULL THEN 'inserted'
            WHEN d.consumo IS NOT DISTINCT FROM t.consumo
                 AND d.generacion IS NOT DISTINCT FROM t.generacion
                 AND d.hora_dia IS NOT DISTINCT FROM t.hora_dia THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM latest d LEFT JOIN current_readings t USING (idexcel, fecha)
UNION ALL
SELECT idexcel, fecha, consumo, generacion, hora_dia, 'kept'
FROM current_readings ANTI JOIN latest USING (idexcel, fecha)
