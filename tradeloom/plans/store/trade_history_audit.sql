WITH versions AS (
    SELECT *,
           (SELECT min(start_dt) FROM trade_store
            WHERE src_system_cd = own.src_system_cd AND rss_trade_id = own.rss_trade_id AND start_dt > own.start_dt)
               AS next_start_dt
    FROM trade_store AS own
    WHERE src_system_cd IS NOT NULL AND rss_trade_id IS NOT NULL
)
SELECT src_system_cd, rss_trade_id, count(*) AS version_rows, count(*) FILTER (is_current_ind = 'Y') AS current_rows,
       count(*) - count(DISTINCT start_dt) AS extra_starts,
       count(next_start_dt) FILTER (end_dt < next_start_dt) AS gap_rows,
       count(next_start_dt) FILTER (end_dt IS NULL OR end_dt > next_start_dt) AS overlap_rows
FROM versions
GROUP BY src_system_cd, rss_trade_id
HAVING current_rows <> 1 OR extra_starts > 0 OR gap_rows > 0 OR overlap_rows > 0
