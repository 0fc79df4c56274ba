WITH RECURSIVE links AS (
    SELECT DISTINCT management_id AS child, parent_management_id AS parent
    FROM ref_data
    WHERE ref_type = 'TREE' AND management_id <> parent_management_id
), paths (management_id, ancestor_id, distance) USING KEY (management_id, ancestor_id) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT path.management_id, parent, path.distance + 1
    FROM paths AS path
    JOIN links ON child = path.ancestor_id AND parent <> path.management_id
    ANTI JOIN recurring.paths AS known ON known.management_id = path.management_id AND known.ancestor_id = parent
)
SELECT * FROM paths
