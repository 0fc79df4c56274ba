-- uses: trade_sales_credit
WITH latest AS (
    FROM trade_sales_credit
    WHERE rss_trade_sk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rss_trade_sk
        ORDER BY src_last_update_dt DESC, extract_dt DESC, src_trade_status_cd DESC, src_trade_dt DESC,
                 rss_sales_person_id DESC, sales_credit_cad DESC, pre_sales_credit_cad DESC) = 1
)
SELECT rss_sales_person_id, CAST(date_trunc('month', src_trade_dt) AS DATE) AS trade_month,
       count(*) AS trade_count,
       count(*) FILTER (sales_credit_cad IS NULL) AS unconverted_count,
       CAST(coalesce(sum(sales_credit_cad), 0) AS DECIMAL(30, 6)) AS credit_cad,
       CAST(coalesce(sum(pre_sales_credit_cad), 0) AS DECIMAL(30, 6)) AS pre_credit_cad
FROM latest
WHERE src_trade_status_cd IS DISTINCT FROM 'CANCEL'
GROUP BY ALL
