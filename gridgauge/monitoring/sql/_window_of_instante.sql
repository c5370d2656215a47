strftime(time_bucket(INTERVAL 5 MINUTE, instante), 'metricas_%Y%m%dT%H%M%SZ_')
    || strftime(time_bucket(INTERVAL 5 MINUTE, instante) + INTERVAL 5 MINUTE, '%Y%m%dT%H%M%SZ.csv')
