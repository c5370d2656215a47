{{usage}},
typed_requests AS (
    SELECT request_id, coalesce(step_seconds, 1) AS step, coalesce(window_seconds, 300) AS width,
           list_count([nullif(start_text, ''), nullif(end_text, '')]) AS n_bounds,
           list_transform([start_text, end_text], lambda bound: CASE WHEN regexp_full_match(bound,
               '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
               THEN epoch_us(try_cast(regexp_replace(bound, '\.\d+', '')
                   || if(regexp_matches(bound, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)) // 1000000
           END) AS bounds,
           if(n_bounds = 0, epoch_us(requested_at) // 1000000 // nullif(width, 0) * width, bounds[2])
               AS high,
           if(n_bounds = 0, high - width, bounds[1]) AS low
    FROM export_requests
),
requests AS (
    SELECT *,
           CASE WHEN n_bounds = 0 AND width <= 0 THEN 'window_not_positive'
                WHEN n_bounds = 1 THEN 'one_bound_only'
                WHEN low IS NULL OR high IS NULL THEN 'unreadable_bound'
                WHEN high <= low THEN 'end_not_after_start'
                WHEN step <= 0 THEN 'step_not_positive' END AS reason,
           CASE WHEN reason IS NULL
                THEN strftime(make_timestamp(low * 1000000), 'metricas_%Y%m%dT%H%M%SZ_')
                     || strftime(make_timestamp(high * 1000000), '%Y%m%dT%H%M%SZ.csv')
           END AS window_name
    FROM typed_requests
),
requested AS (
    SELECT request_id, window_name, instante, contenedor, metrica, valor, unidad,
           request_id = min(request_id) OVER (PARTITION BY window_name) AS is_first
    FROM requests JOIN usage ON tick >= low AND tick < high AND (tick - low) % nullif(step, 0) = 0
    WHERE reason IS NULL
)
