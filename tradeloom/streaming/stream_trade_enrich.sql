-- uses: staged_trades
SELECT rss_trade_sk, src_last_update_dt, src_book_id, src_ccy_cd, src_risk_cd,
       rss_product_id, mapping_type, trade_ind_category, grid_info
FROM staged_trades
WHERE is_primary
