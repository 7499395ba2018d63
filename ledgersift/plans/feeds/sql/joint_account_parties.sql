-- uses: memberships
SELECT a.customer_seq, b.customer_seq AS party_seq, 'JOINT MEMBER' AS relation, b.status
FROM memberships a JOIN memberships b USING (joint_id)
WHERE a.customer_seq <> b.customer_seq
UNION
SELECT c.customer_seq, m.customer_seq, 'JOINT ACCOUNT', m.status
FROM core_customer c JOIN memberships m ON m.joint_id = c.customer_id
