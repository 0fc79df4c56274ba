-- uses: batch_admission, landing_by_provider, grid_adjustment_resolve, grid_risk_resolve
SELECT extract_id, grid_nm, src_system_cd, rss_product_id, start_dt, end_dt,
       cc_code, src_risk_cd, src_ccy_cd, etrade_flag, multiplier
FROM batch_admission
JOIN landing_by_provider USING (source_system_code)
JOIN (FROM grid_adjustment_resolve UNION ALL BY NAME FROM grid_risk_resolve) ON src_system_cd = source_system_code
WHERE batch_admission.verdict = 'admitted' AND landing_by_provider.verdict = 'ok'
