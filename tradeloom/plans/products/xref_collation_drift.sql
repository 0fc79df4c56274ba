WITH codes AS (
    SELECT 'book' AS side, src_book_id AS code, NULL AS product FROM landing_lake
    WHERE src_system_cd = 'TOME' AND error_cd = '0' AND src_book_id IS NOT NULL
    UNION ALL
    SELECT 'mapping', src_sys_product_id, rss_product_id FROM product_xref
    WHERE src_system_cd = 'TOME' AND xref_type = 'PLAIN'
), forms AS (
    SELECT *, regexp_replace(code, ' +$', '') AS trimmed,
           translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM codes
), books AS (
    SELECT code AS src_book_id, count(*) AS row_count,
           (SELECT min(product) FROM forms WHERE code = book.code) AS exact_product_id,
           (SELECT min(product) FROM forms WHERE trimmed = book.trimmed) AS trimmed_product_id,
           (SELECT min(product) FROM forms WHERE folded = book.folded) AS folded_product_id
    FROM forms AS book
    WHERE side = 'book'
    GROUP BY code, trimmed, folded
)
SELECT * FROM books
WHERE exact_product_id IS DISTINCT FROM trimmed_product_id OR exact_product_id IS DISTINCT FROM folded_product_id
