-- uses: known_collateral
-- A node has one parent, so a walk can only repeat itself by returning to its root.
WITH RECURSIVE walk(root_id, node_id, depth) AS (
  SELECT node_id, node_id, 0 FROM facility_node
  WHERE status = '1' AND node_id IN (SELECT root_id FROM known_collateral WHERE status = '05')
  UNION ALL
  SELECT root_id, child.node_id, depth + 1
  FROM walk JOIN facility_node child ON child.parent_id = walk.node_id AND child.node_id <> root_id
)
SELECT walk.*, subject, currency, approved FROM walk JOIN facility_node USING (node_id)
