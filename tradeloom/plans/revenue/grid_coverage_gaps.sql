-- uses: priced_trades
SELECT rss_product_id, src_risk_cd, src_ccy_cd, count(*) AS row_count,
       CAST(coalesce(sum(src_revenue_grid_amt), 0) AS DECIMAL(30, 6)) AS revenue,
       min(src_trade_dt) AS first_trade_dt, max(src_trade_dt) AS last_trade_dt
FROM priced_trades
WHERE staged AND grid_info IS NULL
  AND risk_multiplier IS NULL AND ccy_multiplier IS NULL AND channel_multiplier IS NULL
GROUP BY ALL
