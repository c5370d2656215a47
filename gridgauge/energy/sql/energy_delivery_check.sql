WITH {{delivered}}
SELECT file_name,
       CASE WHEN line_text IN ('', chr(13)) THEN 'empty_line'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN fecha IS NULL AND f[1] IS NOT NULL THEN 'bad_fecha'
            WHEN consumo IS NULL AND f[2] IS NOT NULL THEN 'bad_consumo'
            WHEN generacion IS NULL AND f[3] IS NOT NULL THEN 'bad_generacion'
            WHEN hora_dia IS NULL AND f[4] IS NOT NULL THEN 'bad_hora_dia'
            WHEN idexcel IS NULL AND f[5] IS NOT NULL THEN 'bad_idexcel'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM line_values JOIN energy_lines USING (file_name, line_no) GROUP BY ALL
