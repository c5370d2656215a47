readings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fecha)) AS fecha) FROM energy_readings
),
current_readings AS (
    SELECT * FROM readings
    WHERE idexcel IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idexcel, fecha ORDER BY id DESC) = 1
)
