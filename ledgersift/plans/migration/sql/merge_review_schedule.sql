-- uses: staged_risks, migrated_targets
WITH held AS (
  SELECT target_no, item.* FROM (SELECT target_no, unnest(reviews) AS item FROM migrated_targets)
), asked AS (
  SELECT target_no, rank, try_strptime(review_date, '%Y-%m-%d')::DATE AS due
  FROM staged_risks
  WHERE regexp_full_match(review_date, '\d{4}-\d\d-\d\d') AND review_date NOT LIKE '0000%'
    AND due IS NOT NULL
), advanced AS (
  SELECT target_no, min(due) AS due
  FROM asked a JOIN migrated_targets m USING (target_no) JOIN held h USING (target_no)
  WHERE h.status = 'P' AND due < h.review_date AND a.rank > m.rank
  GROUP BY target_no
)
SELECT target_no, review_date, if(closes, 'L', status) AS status,
       if(closes, 'CLOSED', 'KEPT') AS outcome
FROM (SELECT *, status = 'P' AND target_no IN (SELECT target_no FROM advanced) AS closes FROM held)
UNION ALL
SELECT target_no, due, 'P', 'ADVANCED' FROM advanced
UNION ALL
SELECT target_no, min(due), 'P', 'SEEDED' FROM asked
WHERE target_no NOT IN (SELECT target_no FROM held WHERE status = 'P')
GROUP BY target_no
