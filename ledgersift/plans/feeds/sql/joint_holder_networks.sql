-- uses: memberships
WITH RECURSIVE live AS (
  SELECT DISTINCT customer_seq, joint_id FROM memberships WHERE status = 'O'
), reached(joint_id, start_seq) AS (
  SELECT joint_id, min(customer_seq) FROM live GROUP BY joint_id
  UNION
  SELECT onward.joint_id, start_seq
  FROM reached JOIN live USING (joint_id) JOIN live onward USING (customer_seq)
), labelled AS (
  SELECT * FROM live
  JOIN (SELECT joint_id, min(start_seq) AS network_id FROM reached GROUP BY ALL) USING (joint_id)
)
SELECT DISTINCT customer_seq, network_id,
       count(DISTINCT customer_seq) OVER (PARTITION BY network_id) AS members,
       count(DISTINCT joint_id) OVER (PARTITION BY network_id) AS joint_count
FROM labelled
