SELECT DISTINCT message_id, src_system_cd, rss_trade_sk, src_last_update_dt, extract_dt FROM landing_lake
