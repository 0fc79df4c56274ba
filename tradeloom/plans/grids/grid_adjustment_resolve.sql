-- uses: product_ancestor_bridge
WITH rules AS (
    SELECT * FROM rate_grid WHERE grid_nm IN ('ADJUSTMENT', 'ADJUSTMENT_PRE') AND src_system_cd IS NOT NULL
), direct AS (
    SELECT grid_nm, src_system_cd, rss_product_id, cc_code, start_dt, end_dt, multiplier
    FROM rules
    WHERE with_children = 'N'
), deepest AS (
    SELECT grid_nm, src_system_cd, bridge.rss_product_id, cc_code, start_dt, end_dt, multiplier
    FROM rules
    JOIN product_ancestor_bridge AS bridge ON ancestor_id = rules.rss_product_id
    WHERE with_children = 'Y' AND ancestor_depth IS NOT NULL
      AND cc_code IS NOT NULL AND start_dt IS NOT NULL AND end_dt IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY grid_nm, src_system_cd, bridge.rss_product_id, cc_code, start_dt, end_dt
                         ORDER BY ancestor_depth DESC) = 1
)
SELECT *, false AS inherited FROM direct
UNION ALL
SELECT *, true FROM deepest ANTI JOIN direct USING (grid_nm, src_system_cd, rss_product_id, cc_code, start_dt, end_dt)
