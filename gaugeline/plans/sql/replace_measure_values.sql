SELECT datetime, machine_id,
    CASE WHEN volt = 10 THEN 20 ELSE volt END AS volt,
    CASE WHEN rotate = 10 THEN 20 ELSE rotate END AS rotate,
    CASE WHEN pressure = 10 THEN 20 ELSE pressure END AS pressure,
    CASE WHEN vibration = 10 THEN 20 ELSE vibration END AS vibration
FROM telemetry
