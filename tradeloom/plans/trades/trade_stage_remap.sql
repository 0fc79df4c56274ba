-- uses: mapped_trades
WITH known_notes AS (
    SELECT row_no, note
    FROM normalised_trades AS trade
    JOIN trade_exception AS raised USING (src_trade_id)
    WHERE raised.src_system_cd = 'TOME' AND exception_type = 'NEW ISSUE ZERO' AND note <> ''
      AND raised.src_last_update_dt <= extract_dt
    QUALIFY raised.src_last_update_dt = max(raised.src_last_update_dt) OVER (PARTITION BY row_no)
), offered AS (
    FROM mapping_candidates WHERE rule_no <> 2
    UNION ALL
    SELECT row_no, 2, rss_product_id, note
    FROM known_notes
    JOIN product_xref ON src_sys_product_id = note
    WHERE xref_type = 'PLAIN' AND src_system_cd = 'TOME'
), at_landing AS (
    SELECT row_no, coalesce(note, src_product_id) AS old_src_product_id,
           CASE rule_no WHEN 1 THEN 'BDR' WHEN 2 THEN 'NOTE' END AS old_mapping_type,
           rss_product_id AS old_rss_product_id
    FROM normalised_trades
    JOIN (SELECT DISTINCT ON (row_no) * FROM offered ORDER BY row_no, rule_no, rss_product_id NULLS LAST, note)
        USING (row_no)
)
SELECT rss_trade_sk, src_last_update_dt, extract_dt, old_src_product_id, old_mapping_type, old_rss_product_id,
       src_product_id, mapping_type, rss_product_id
FROM mapped_trades
JOIN at_landing USING (row_no)
WHERE is_primary
  AND (old_src_product_id IS DISTINCT FROM src_product_id OR old_mapping_type IS DISTINCT FROM mapping_type
       OR old_rss_product_id IS DISTINCT FROM rss_product_id)
