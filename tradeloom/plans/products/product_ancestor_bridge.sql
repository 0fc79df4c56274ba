-- uses: product_paths
WITH levels AS (SELECT rss_product_id, unnest(path) AS ancestor_id, unnest([1, 2, 3, 4, 5]) AS k FROM product_paths)
SELECT levels.rss_product_id, ancestor_id, min(k) AS level_no,
       any_value(depth) AS ancestor_depth, any_value(product_nm) AS ancestor_nm
FROM levels
LEFT JOIN product_paths AS ancestor ON ancestor.rss_product_id = ancestor_id
WHERE ancestor_id IS NOT NULL
GROUP BY levels.rss_product_id, ancestor_id
