WITH RECURSIVE trades AS (
    SELECT src_system_cd, src_trade_id, min(nullif(src_trade_id_orig, src_trade_id)) AS parent
    FROM landing_lake
    WHERE error_cd = '0' AND src_system_cd IS NOT NULL AND src_trade_id IS NOT NULL
    GROUP BY ALL
), walks AS (
    SELECT src_system_cd, src_trade_id, [src_trade_id] AS chain, parent FROM trades
    UNION ALL
    SELECT walks.src_system_cd, walks.src_trade_id, list_append(chain, walks.parent), trades.parent
    FROM walks
    LEFT JOIN trades ON trades.src_system_cd = walks.src_system_cd AND trades.src_trade_id = walks.parent
    WHERE NOT list_contains(chain, walks.parent)
)
SELECT src_system_cd, src_trade_id,
       any_value(chain[-1]) FILTER (parent IS NULL) AS root_trade_id,
       CAST(any_value(len(chain) - 1) FILTER (parent IS NULL) AS INTEGER) AS hops
FROM walks
GROUP BY ALL
