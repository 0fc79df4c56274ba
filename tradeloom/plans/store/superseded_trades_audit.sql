-- uses: superseding_rows
SELECT rss_trade_id, start_dt, end_dt, kept.src_trade_dt, is_current_ind,
       if(bool_or(src_last_update_dt = start_dt), 'same_start', 'later_start') AS reason,
       count(*) AS cause_rows, min(src_last_update_dt) AS first_cause_dt
FROM (SELECT row_number() OVER () AS row_no, * FROM trade_store WHERE src_system_cd = 'TOME') AS kept
JOIN superseding_rows ON rss_trade_sk = rss_trade_id AND src_last_update_dt <= start_dt
GROUP BY row_no, rss_trade_id, start_dt, end_dt, kept.src_trade_dt, is_current_ind
