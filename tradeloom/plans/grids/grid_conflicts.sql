-- uses: grid_risk_resolve
SELECT one.grid_nm, one.src_system_cd, one.rss_product_id, one.src_risk_cd, one.src_ccy_cd, one.etrade_flag,
       count(*) AS pair_count, min(greatest(one.start_dt, other.start_dt)) AS first_conflict_dt
FROM grid_risk_resolve AS one
JOIN grid_risk_resolve AS other USING (grid_nm, src_system_cd, rss_product_id)
WHERE one.src_risk_cd IS NOT DISTINCT FROM other.src_risk_cd
  AND one.src_ccy_cd IS NOT DISTINCT FROM other.src_ccy_cd
  AND one.etrade_flag IS NOT DISTINCT FROM other.etrade_flag
  AND one.multiplier < other.multiplier
  AND one.start_dt < one.end_dt AND one.start_dt < other.end_dt
  AND other.start_dt < one.end_dt AND other.start_dt < other.end_dt
GROUP BY ALL
