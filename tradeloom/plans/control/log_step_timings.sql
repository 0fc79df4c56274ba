WITH timed AS (
    SELECT DISTINCT *,
           CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000 END AS ms
    FROM etl_log
    WHERE step_nm IS NOT NULL AND started_at IS NOT NULL
)
SELECT step_nm, CAST(date_trunc('month', started_at) AS DATE) AS run_month,
       count(*) AS runs, count(*) FILTER (log_type = 1) AS errors,
       CAST(coalesce(sum(row_cnt), 0) AS BIGINT) AS rows_touched,
       CAST(sum(ms) AS BIGINT) AS total_ms, max(ms) AS max_ms,
       left(strftime(min(started_at), '%Y-%m-%d %H:%M:%S.%f'), 23) AS first_start
FROM timed
GROUP BY step_nm, run_month
