-- uses: staged_trades
SELECT rss_trade_sk, src_last_update_dt, src_legal_entity, src_risk_cd, src_trade_qty
FROM staged_trades
WHERE is_primary
