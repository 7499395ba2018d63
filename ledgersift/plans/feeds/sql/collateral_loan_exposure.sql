-- uses: collateral_facility_tree
SELECT t.root_id, t.node_id, line.facility_id, subjects.label AS facility_name, owner.customer_id,
       collateral_no, pledge_rate, allocation_rate, account_seq, a.currency, a.balance,
       if(above_line.syndication = 'GEN' OR above_root.syndication IN ('AP', 'AR'), 'Y', '')
         AS syndicated
FROM collateral_facility_tree t
JOIN known_collateral USING (root_id)
JOIN facility_node line ON line.node_id = t.node_id
JOIN facility_node root ON root.node_id = t.root_id
JOIN code_lookup subjects ON subjects.code_set = 'SUBJECT' AND subjects.code = line.subject
JOIN core_account a ON a.node_id = t.node_id AND a.kind = 'LOAN' AND a.balance > 0
JOIN core_customer owner ON owner.customer_seq = root.customer_seq
LEFT JOIN facility_node above_line ON above_line.node_id = line.parent_id
LEFT JOIN facility_node above_root ON above_root.node_id = root.parent_id
