WITH {{points}},
services AS (SELECT count(*) AS n_points, sum(n_versions) AS n_samples FROM cpu GROUP BY contenedor)
SELECT TIMESTAMP '2026-05-24 00:10:00' AS generado_en, sum(n_samples)::BIGINT AS n_cpu_samples,
       count(*) FILTER (n_points < 5) AS n_services_skipped,
       count(*) FILTER (n_points >= 5) AS n_services_forecast,
       15 * n_services_forecast AS n_forecast_rows
FROM services
