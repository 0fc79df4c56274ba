-- uses: grid_adjustment_resolve
WITH smallest AS (
    SELECT grid_nm, src_system_cd, rss_product_id, cc_code, start_dt, end_dt, min(multiplier) AS multiplier
    FROM grid_adjustment_resolve
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT src_system_cd, rss_product_id, cc_code, start_dt, end_dt, post.multiplier, pre.multiplier AS pre_multiplier,
       CASE WHEN pre.multiplier IS NULL THEN 'added' WHEN post.multiplier IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type
FROM (FROM smallest WHERE grid_nm = 'ADJUSTMENT') AS post
FULL JOIN (FROM smallest WHERE grid_nm = 'ADJUSTMENT_PRE') AS pre
    USING (src_system_cd, rss_product_id, cc_code, start_dt, end_dt)
WHERE post.multiplier IS DISTINCT FROM pre.multiplier
