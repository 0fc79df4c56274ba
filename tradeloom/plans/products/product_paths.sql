SELECT rss_product_id, product_nm, product_hierarchy_depth AS depth,
       [rss_product_lvl1_id, rss_product_lvl2_id, rss_product_lvl3_id, rss_product_lvl4_id, rss_product_lvl5_id] AS path
FROM product_tree
