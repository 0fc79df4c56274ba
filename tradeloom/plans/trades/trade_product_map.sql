-- uses: mapped_trades
SELECT rss_trade_sk, src_last_update_dt, src_book_id, src_product_id, mapping_type, rss_product_id
FROM mapped_trades
WHERE is_primary
