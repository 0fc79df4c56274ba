SELECT * FROM landing_lake
WHERE src_system_cd = 'TOME' AND error_cd = '0' AND src_provider IS DISTINCT FROM 'POTS'
