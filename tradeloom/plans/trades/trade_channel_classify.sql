-- uses: classified_trades
SELECT rss_trade_sk, src_last_update_dt, src_e_trade_ind, is_processed_trade, trade_ind_category
FROM classified_trades
WHERE is_primary
