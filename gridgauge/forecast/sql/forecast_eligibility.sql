SELECT contenedor, count(*) AS n_rows, count(instante) FILTER (isfinite(valor)) AS n_valid,
       count(DISTINCT instante) FILTER (isfinite(valor)) AS n_points,
       n_points >= 5 AS eligible, if(eligible, 15, 0) AS n_forecast_rows
FROM metric_history WHERE metrica = 'cpu_usage' AND contenedor IS NOT NULL GROUP BY contenedor
