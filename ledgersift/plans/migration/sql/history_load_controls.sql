-- uses: migrate_monthly_facts, migrate_account_summaries, migrate_transactions
-- What is not loaded was either held already or had no customer.
WITH loaded AS (
  SELECT 'FACT' AS family, channel AS kind FROM migrate_monthly_facts
  UNION ALL SELECT 'SMRY', channel FROM migrate_account_summaries
  UNION ALL SELECT 'DETAIL', txn_type FROM migrate_transactions
), mapped AS (
  SELECT family, kind FROM staged_history WHERE family IS NOT NULL
), staged AS (
  SELECT family, kind FROM typed_history WHERE family IS NOT NULL AND bank = 'SOURCE'
)
SELECT CASE family WHEN 'FACT' THEN 'monthly_facts' WHEN 'SMRY' THEN 'account_summaries'
                   ELSE 'transactions' END AS table_name,
       kind, fate, count(*) AS row_count
FROM (
  SELECT *, 'LOADED' AS fate FROM loaded
  UNION ALL SELECT *, 'ALREADY_HELD' FROM (FROM mapped EXCEPT ALL FROM loaded)
  UNION ALL SELECT *, 'NO_CUSTOMER' FROM (FROM staged EXCEPT ALL FROM mapped)
)
GROUP BY ALL
