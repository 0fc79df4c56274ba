-- What a load from the lake stages, without the ids: tied rows may take theirs in any order.
-- uses: lake_extract, staged_trades
SELECT extract_id, src_system_cd, rss_trade_sk, src_last_update_dt, extract_dt, src_book_id, src_ccy_cd, src_risk_cd,
       src_trade_qty, rss_product_id, mapping_type, trade_ind_category, grid_info
FROM lake_extract
JOIN staged_trades ON is_primary
