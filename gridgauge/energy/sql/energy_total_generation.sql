SELECT count(*) AS total_registres, sum(generacion)::DECIMAL(20, 3) AS total_generacion
FROM energy_readings
