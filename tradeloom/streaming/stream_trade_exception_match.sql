SELECT src_trade_id, rss_trade_sk, trade.src_last_update_dt, note, raised.src_last_update_dt AS noted_dt
FROM landing_lake AS trade
JOIN trade_exception AS raised USING (src_system_cd, src_trade_id)
WHERE src_system_cd = 'TOME' AND error_cd = '0' AND exception_type = 'NEW ISSUE ZERO' AND note <> ''
  AND noted_dt BETWEEN trade.src_last_update_dt - INTERVAL 168 HOURS AND trade.src_last_update_dt + INTERVAL 168 HOURS
