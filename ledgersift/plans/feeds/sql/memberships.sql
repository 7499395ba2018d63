SELECT customer_seq, item.joint_id, if(item.status = '1', 'O', 'C') AS status
FROM (SELECT customer_seq, unnest(joint_accounts) AS item FROM core_customer)
WHERE item.joint_id IS NOT NULL
