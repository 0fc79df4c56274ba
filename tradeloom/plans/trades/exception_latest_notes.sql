SELECT src_trade_id, note, src_last_update_dt
FROM trade_exception
WHERE src_system_cd = 'TOME' AND exception_type = 'NEW ISSUE ZERO' AND note <> '' AND src_trade_id IS NOT NULL
QUALIFY src_last_update_dt = max(src_last_update_dt) OVER (PARTITION BY src_trade_id)
