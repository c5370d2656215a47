documents AS (
    SELECT *, CASE WHEN json_valid(response_text) THEN response_text END::JSON AS document
    FROM range_responses
),
answered AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                   WHEN (document ->> '$.status') IS DISTINCT FROM 'success'
                        OR json_type(document, '$.data.result') IS DISTINCT FROM 'ARRAY'
                   THEN 'failed' END AS fault
    FROM documents
),
answer_series AS (
    SELECT response_id, generate_subscripts(result, 1) AS series_no, unnest(result) AS series
    FROM (SELECT response_id, json_extract(document, '$.data.result[*]') AS result
          FROM answered WHERE fault IS NULL)
),
raw_pairs AS (
    SELECT response_id, series_no, contenedor,
           generate_subscripts(pairs, 1) AS pair_no, unnest(pairs) AS pair
    FROM (SELECT response_id, series_no, json_extract(series, '$.values[*]') AS pairs,
                 coalesce(series ->> '$.metric.container_label_com_docker_compose_service',
                          'desconocido') AS contenedor
          FROM answer_series)
),
pairs AS (
    SELECT response_id, series_no::INTEGER AS series_no, pair_no::INTEGER AS pair_no,
           try(make_timestamp(trunc((pair ->> 0)::DOUBLE)::BIGINT * 1000000)) AS instante,
           contenedor,
           CASE WHEN regexp_full_match(pair ->> 1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]Inf')
                THEN try_cast(pair ->> 1 AS DOUBLE) END AS valor
    FROM raw_pairs
)
