line_fields AS (
    SELECT file_name, line_no,
           list_transform(
               string_split(regexp_replace(line_text, '\r$', ''), ','),
               lambda field: nullif(nullif(regexp_replace(field, '^"(.*)"$', '\1'), '\N'), '')
           ) AS f
    FROM energy_lines WHERE line_no > 1
),
line_values AS (
    SELECT file_name, line_no, f,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND f[1] NOT LIKE '0000%'
                THEN try_cast(f[1] AS TIMESTAMP) END AS fecha,
           CASE WHEN regexp_full_match(f[2], '-?\d+(\.\d+)?')
                THEN try_cast(f[2] AS DECIMAL(10, 3)) END AS consumo,
           CASE WHEN regexp_full_match(f[3], '-?\d+(\.\d+)?')
                THEN try_cast(f[3] AS DECIMAL(10, 3)) END AS generacion,
           CASE WHEN regexp_full_match(f[4], '-?\d+') THEN try_cast(f[4] AS INTEGER) END AS hora_dia,
           CASE WHEN regexp_full_match(f[5], '-?\d+') THEN try_cast(f[5] AS BIGINT) END AS idexcel
    FROM line_fields
),
delivered AS (
    SELECT file_name, line_no,
           len(f) = 5 AND list_transform(f, lambda field: field IS NULL) = [
               fecha IS NULL, consumo IS NULL, generacion IS NULL, hora_dia IS NULL, idexcel IS NULL
           ] AS accepted,
           fecha, consumo, generacion, hora_dia, idexcel
    FROM line_values
)
