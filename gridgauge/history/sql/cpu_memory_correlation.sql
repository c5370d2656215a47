WITH {{points}}
SELECT contenedor, count(*) AS n_pairs, avg(cpu.valor) AS cpu_mean, avg(m.valor) AS mib_mean,
       CASE WHEN count(DISTINCT cpu.valor) > 1 AND count(DISTINCT m.valor) > 1
            THEN corr(cpu.valor, m.valor) END AS correlation
FROM cpu JOIN points m USING (contenedor, instante)
WHERE m.metrica = 'memory_usage' GROUP BY contenedor
