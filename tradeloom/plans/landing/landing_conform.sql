SELECT 'lake' AS feed, * FROM landing_lake
UNION ALL BY NAME
SELECT 'direct' AS feed, *, 'N' AS is_processed_trade FROM landing_direct
