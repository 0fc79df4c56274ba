-- uses: classified_trades, mapping_candidates
SELECT * REPLACE (coalesce(note, src_product_id) AS src_product_id),
       CASE rule_no WHEN 1 THEN 'BDR' WHEN 2 THEN 'NOTE' END AS mapping_type
FROM classified_trades
JOIN (SELECT DISTINCT ON (row_no) * FROM mapping_candidates ORDER BY row_no, rule_no, rss_product_id NULLS LAST, note)
    USING (row_no)
