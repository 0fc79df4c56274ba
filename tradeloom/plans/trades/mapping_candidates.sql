-- Every product that some rule offers for a trade.
-- uses: normalised_trades, structured_rate_books, exception_latest_notes
SELECT row_no, 1 AS rule_no,
       (SELECT min(rss_product_id) FROM product_tree WHERE product_nm = 'Structured Rates') AS rss_product_id,
       CAST(NULL AS VARCHAR) AS note
FROM normalised_trades
JOIN structured_rate_books USING (src_book_id)
UNION ALL
SELECT row_no, 2, rss_product_id, note
FROM normalised_trades
JOIN exception_latest_notes USING (src_trade_id)
JOIN product_xref USING (src_system_cd)
WHERE xref_type = 'PLAIN' AND src_sys_product_id = note
UNION ALL
SELECT row_no, 3, rss_product_id, NULL
FROM normalised_trades
JOIN product_xref ON src_sys_product_id = src_book_id AND start_dt <= src_trade_dt AND src_trade_dt < end_dt
WHERE xref_type = 'DATED' AND product_xref.src_system_cd = 'TOME'
UNION ALL
SELECT row_no, 4, rss_product_id, NULL
FROM normalised_trades
JOIN product_xref USING (src_system_cd)
WHERE xref_type = 'PLAIN' AND src_sys_product_id = src_book_id
UNION ALL
SELECT row_no, 5, 1, NULL FROM normalised_trades
