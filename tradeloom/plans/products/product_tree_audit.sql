-- uses: product_paths
WITH levels AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM product_paths),
earlier_levels AS (SELECT *, unnest(range(1, k)) AS j FROM levels)
SELECT rss_product_id, 'no_depth' AS problem FROM product_paths WHERE depth IS NULL
UNION
SELECT rss_product_id, 'wrong_depth' FROM product_paths
WHERE depth NOT BETWEEN 1 AND 5 OR (depth IS NOT NULL AND path[depth] IS DISTINCT FROM rss_product_id)
UNION
SELECT rss_product_id, 'level_gap' FROM earlier_levels WHERE path[j] IS NULL AND path[k] IS NOT NULL
UNION
SELECT rss_product_id, 'unknown_ancestor' FROM levels WHERE path[k] NOT IN (SELECT rss_product_id FROM product_tree)
UNION
SELECT own.rss_product_id, 'path_mismatch'
FROM earlier_levels AS own
JOIN product_paths AS ancestor ON ancestor.rss_product_id = own.path[k]
WHERE own.path[j] <> ancestor.path[j]
