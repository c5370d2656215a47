folder_lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS lines FROM history_files
          WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%')
),
folder_fields AS (
    SELECT file_path, line_no, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS f
    FROM folder_lines WHERE line <> ''
),
folder AS (
    SELECT file_path, line_no,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?')
                THEN try_cast(f[1][:19] AS TIMESTAMP) END AS instante,
           f[2] AS contenedor, f[3] AS metrica,
           CASE WHEN regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]Inf')
                THEN try_cast(f[4] AS DOUBLE) END AS valor,
           f[5] AS unidad
    FROM folder_fields
),
folder_points AS (
    SELECT * FROM folder
    WHERE instante IS NOT NULL AND contenedor IS NOT NULL AND metrica IS NOT NULL AND isfinite(valor)
    QUALIFY row_number() OVER (
        PARTITION BY instante, contenedor, metrica ORDER BY file_path DESC, line_no DESC
    ) = 1
)
