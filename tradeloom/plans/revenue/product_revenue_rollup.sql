-- uses: mapped_trades, product_ancestor_bridge
WITH nodes AS (
    SELECT rss_product_id, ancestor_id AS node_id FROM product_ancestor_bridge
    UNION
    SELECT rss_product_id, rss_product_id FROM mapped_trades
)
SELECT node_id, (SELECT product_nm FROM product_tree WHERE product_tree.rss_product_id = node_id) AS node_nm,
       count(*) AS row_count, count(*) FILTER (rss_product_id = node_id) AS direct_rows,
       CAST(sum(coalesce(src_trade_qty, 0)) AS DECIMAL(30, 6)) AS total_qty,
       CAST(sum(coalesce(src_revenue_grid_amt, 0)) AS DECIMAL(30, 6)) AS revenue
FROM mapped_trades
JOIN nodes USING (rss_product_id)
WHERE is_primary
GROUP BY node_id
