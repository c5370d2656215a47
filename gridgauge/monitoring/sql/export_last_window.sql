WITH {{usage}}
SELECT {{window_of_instante}} AS window_name, instante, contenedor, metrica, valor, unidad
FROM usage JOIN closed ON tick >= closed_until - 300 AND tick < closed_until
