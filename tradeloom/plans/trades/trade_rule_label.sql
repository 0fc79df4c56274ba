-- uses: labelled_trades
SELECT rss_trade_sk, src_last_update_dt, grid_info FROM labelled_trades WHERE is_primary
