WITH {{usage}}
SELECT instante, contenedor, valor AS memoria_mib FROM usage WHERE metrica = 'memory_usage'
