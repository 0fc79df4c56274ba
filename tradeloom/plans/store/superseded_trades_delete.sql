-- uses: superseding_rows
SELECT * FROM trade_store
WHERE NOT EXISTS (
    FROM superseding_rows
    WHERE trade_store.src_system_cd = 'TOME' AND rss_trade_sk = rss_trade_id AND src_last_update_dt <= start_dt
)
