WITH {{usage}}
SELECT instante, contenedor, valor AS cpu_percent FROM usage WHERE metrica = 'cpu_usage'
