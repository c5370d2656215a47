CASE WHEN slope > 0.01 THEN 'tendencia_ascendente' WHEN slope < -0.01 THEN 'tendencia_descendente'
     ELSE 'tendencia_estable' END
