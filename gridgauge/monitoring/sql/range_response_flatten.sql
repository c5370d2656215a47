WITH {{answers}}
SELECT response_id, coalesce(fault, if(pair_no IS NULL, 'empty', 'ok')) AS outcome,
       series_no, pair_no, instante, contenedor, valor
FROM answered LEFT JOIN pairs USING (response_id)
