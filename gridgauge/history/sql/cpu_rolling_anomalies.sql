WITH {{points}}
SELECT contenedor, instante, valor, avg(valor) OVER recent AS base_mean,
       stddev_samp(valor) OVER recent AS base_sd, (valor - base_mean) / nullif(base_sd, 0) AS score
FROM cpu
WINDOW recent AS (
    PARTITION BY contenedor ORDER BY epoch_us(instante) RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 10 AND min(valor) OVER recent < max(valor) OVER recent
    AND abs(score) > 4
