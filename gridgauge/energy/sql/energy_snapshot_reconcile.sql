WITH compared AS (
    SELECT id, concat_ws(',',
        if(floor(epoch_us(r.fecha) / 1e6) IS DISTINCT FROM floor(epoch_us(s.fecha) / 1e6), 'fecha', NULL),
        if(r.consumo IS DISTINCT FROM s.consumo, 'consumo', NULL),
        if(r.generacion IS DISTINCT FROM s.generacion, 'generacion', NULL),
        if(r.hora_dia IS DISTINCT FROM s.hora_dia, 'hora_dia', NULL),
        if(r.idexcel IS DISTINCT FROM s.idexcel, 'idexcel', NULL)) AS changed_columns
    FROM energy_readings r JOIN energy_snapshot s USING (id)
)
SELECT id, 'changed' AS finding, changed_columns FROM compared WHERE changed_columns != ''
UNION ALL
SELECT id, 'deleted', NULL FROM energy_snapshot ANTI JOIN energy_readings USING (id)
UNION ALL
SELECT id, if(id < (SELECT max(id) FROM energy_snapshot), 'missed', 'new'), NULL
FROM energy_readings ANTI JOIN energy_snapshot USING (id)
