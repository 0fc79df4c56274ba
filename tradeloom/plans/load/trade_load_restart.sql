-- uses: load_checks, superseded_trades_delete, fx_identity_seed, grid_adjustment_resolve, grid_risk_resolve
WITH checks AS (FROM load_checks WHERE source_system_code = 'TOME'),
sizes (table_nm, row_count) AS (
    SELECT 'stage', count(*) FROM landing_lake WHERE src_system_cd = 'TOME' AND error_cd = '0'
    UNION ALL
    SELECT 'trade_store', count(*) FROM superseded_trades_delete
    UNION ALL
    SELECT 'etl_log', count(*) + 1 FROM etl_log ANTI JOIN checks USING (extract_id)
    UNION ALL
    SELECT 'fx_rates', count(*) FROM fx_identity_seed
    UNION ALL
    SELECT 'grids', count(*) FROM (FROM grid_adjustment_resolve UNION ALL BY NAME FROM grid_risk_resolve)
    WHERE src_system_cd = 'TOME'
)
SELECT * FROM sizes
WHERE (SELECT bool_and(if(check_no = 4, EXISTS (FROM landing_lake WHERE src_system_cd = 'TOME'), passes)) FROM checks)
