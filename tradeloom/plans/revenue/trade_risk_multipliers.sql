-- uses: priced_trades
SELECT rss_trade_sk, src_last_update_dt, rss_product_id,
       risk_multiplier, ccy_multiplier, pre_ccy_multiplier, channel_multiplier
FROM priced_trades
WHERE NOT staged
