-- uses: normalised_trades
SELECT rss_trade_sk, src_last_update_dt, src_book_id, src_product_id, src_risk_cd, src_ccy_cd, src_e_trade_ind
FROM normalised_trades
WHERE is_primary
