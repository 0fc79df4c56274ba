SELECT xref_type, src_system_cd, src_sys_product_id, count(DISTINCT one.rss_product_id) AS product_count,
       min(one.rss_product_id) AS min_product_id, max(one.rss_product_id) AS max_product_id
FROM product_xref AS one
JOIN product_xref AS other USING (xref_type, src_system_cd, src_sys_product_id)
WHERE one.rss_product_id <> other.rss_product_id
  AND (xref_type = 'PLAIN'
       OR xref_type = 'DATED' AND one.start_dt < one.end_dt AND one.start_dt < other.end_dt
                              AND other.start_dt < one.end_dt AND other.start_dt < other.end_dt)
GROUP BY ALL
