WITH RECURSIVE units AS (
    SELECT book.src_system_cd, book.src_book_id, transit.management_id
    FROM ref_data AS book
    JOIN ref_data AS transit ON transit.ref_type = 'TRANSIT' AND transit.transit_number = book.transit_number
    WHERE book.ref_type = 'BOOK'
    UNION
    SELECT units.src_system_cd, units.src_book_id, link.parent_management_id
    FROM units
    JOIN ref_data AS link ON link.ref_type = 'TREE' AND link.management_id = units.management_id
)
SELECT management_id, count(DISTINCT (src_system_cd, src_book_id)) AS book_count, count(*) AS row_count,
       CAST(sum(coalesce(src_revenue_grid_amt, 0)) AS DECIMAL(30, 6)) AS revenue
FROM landing_lake
JOIN units USING (src_system_cd, src_book_id)
WHERE error_cd = '0' AND management_id IS NOT NULL
GROUP BY management_id
