-- uses: staged_trades, load_preconditions
SELECT extract_id, src_system_cd, rss_trade_sk, src_last_update_dt, src_book_id, src_ccy_cd, src_risk_cd,
       src_trade_qty, rss_product_id, mapping_type, trade_ind_category, grid_info
FROM load_preconditions
JOIN landing_by_provider USING (source_system_code)
JOIN staged_trades ON src_system_cd = source_system_code AND landing_table = 'landing_' || feed
WHERE may_load
