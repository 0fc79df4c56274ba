-- uses: product_ancestor_bridge
WITH per_product AS (
    SELECT * FROM rate_grid WHERE with_children = 'N'
    UNION ALL
    SELECT rate_grid.* REPLACE (bridge.rss_product_id AS rss_product_id)
    FROM rate_grid
    JOIN product_ancestor_bridge AS bridge ON ancestor_id = rate_grid.rss_product_id
    WHERE with_children = 'Y'
)
SELECT DISTINCT grid_nm, src_system_cd, rss_product_id, start_dt, end_dt, src_risk_cd,
       CASE WHEN grid_nm <> 'RISK' THEN src_ccy_cd END AS src_ccy_cd,
       CASE WHEN grid_nm = 'RISK_CCY_CHANNEL' THEN etrade_flag END AS etrade_flag,
       multiplier
FROM per_product
WHERE grid_nm IN ('RISK', 'RISK_CCY', 'RISK_CCY_PRE', 'RISK_CCY_CHANNEL') AND src_system_cd IS NOT NULL
