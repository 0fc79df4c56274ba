SELECT DISTINCT book.src_book_id
FROM ref_data AS unit
JOIN ref_data AS link ON link.ref_type = 'TREE' AND link.parent_management_id = unit.management_id
JOIN ref_data AS transit ON transit.ref_type = 'TRANSIT' AND transit.management_id = link.management_id
JOIN ref_data AS book ON book.ref_type = 'BOOK' AND book.transit_number = transit.transit_number
WHERE unit.ref_type = 'MANAGEMENT' AND unit.rollup_level = 7 AND unit.management_id IN (81311, 81316)
  AND book.src_system_cd = 'TOME' AND NOT starts_with(book.src_book_id, 'NAGY')
