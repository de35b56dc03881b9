SELECT 'service_level' AS dimension, service_level_code AS code, service_level_name AS name,
       CAST(promised_days AS VARCHAR) AS attribute FROM service_level_master
UNION ALL SELECT 'carrier', carrier_code, carrier_name, carrier_type FROM carrier_master
UNION ALL SELECT 'warehouse', warehouse_code, warehouse_name, city FROM warehouse_master
