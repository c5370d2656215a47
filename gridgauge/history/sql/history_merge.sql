WITH {{points}},
{{folder}}
SELECT instante, contenedor, metrica, i.valor, i.unidad,
       CASE WHEN s.valor IS NULL THEN 'inserted'
            WHEN s.valor = i.valor AND s.unidad IS NOT DISTINCT FROM i.unidad THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM folder_points i LEFT JOIN points s USING (instante, contenedor, metrica)
UNION ALL
SELECT instante, contenedor, metrica, valor, unidad, 'kept'
FROM points ANTI JOIN folder_points USING (instante, contenedor, metrica)
