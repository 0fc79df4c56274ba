-- uses: product_ancestor_bridge
WITH rules AS (
    SELECT DISTINCT grid_nm, src_system_cd, rss_product_id, cc_code, start_dt, end_dt, product_hierarchy_depth AS depth,
           (grid_nm, src_system_cd, cc_code, start_dt, end_dt) AS rivalry, with_children
    FROM rate_grid
    JOIN product_tree USING (rss_product_id)
    WHERE grid_nm IN ('ADJUSTMENT', 'ADJUSTMENT_PRE')
      AND src_system_cd IS NOT NULL AND cc_code IS NOT NULL AND start_dt IS NOT NULL AND end_dt IS NOT NULL
), reach AS (
    SELECT rules.*, bridge.rss_product_id AS product
    FROM rules
    LEFT JOIN product_ancestor_bridge AS bridge ON ancestor_id = rules.rss_product_id
    WHERE with_children = 'Y' AND depth IS NOT NULL
), contested AS (
    SELECT *,
           EXISTS (FROM rules WHERE with_children = 'N' AND rivalry = own.rivalry AND rss_product_id = own.product)
               AS has_direct,
           EXISTS (FROM reach WHERE rivalry = own.rivalry AND product = own.product AND depth > own.depth) AS has_deeper
    FROM reach AS own
)
SELECT grid_nm, src_system_cd, rss_product_id, cc_code, start_dt, end_dt,
       count(product) AS reached,
       count(product) FILTER (has_direct) AS overridden,
       count(product) FILTER (NOT has_direct AND has_deeper) AS shadowed,
       count(product) FILTER (NOT has_direct AND NOT has_deeper) AS applied
FROM contested
GROUP BY ALL
