-- uses: migrate_customer_profiles, migrate_customer_codes, migrate_accounts, migrate_monthly_facts
-- uses: migrate_account_summaries, migrate_transactions, merge_risk_flags, merge_review_schedule
-- uses: merge_related_parties, merge_party_subtypes
WITH added AS (
  SELECT 'customers' AS table_name, target_no FROM migrate_customer_profiles
  UNION ALL SELECT 'codes', target_no FROM migrate_customer_codes
  UNION ALL SELECT 'accounts', target_no FROM migrate_accounts
  UNION ALL SELECT 'monthly_facts', target_no FROM migrate_monthly_facts
  UNION ALL SELECT 'account_summaries', target_no FROM migrate_account_summaries
  UNION ALL SELECT 'transactions', target_no FROM migrate_transactions
  UNION ALL SELECT 'extensions', target_no FROM merge_risk_flags WHERE operation = 'INSERT'
  UNION ALL SELECT 'reviews', target_no FROM merge_review_schedule
            WHERE outcome IN ('SEEDED', 'ADVANCED')
  UNION ALL SELECT 'parties', target_no FROM merge_related_parties WHERE operation = 'INSERT'
  UNION ALL SELECT 'party_subtypes', target_no FROM merge_party_subtypes
)
SELECT table_name, count(added.target_no) AS rows_added, count(created.target_no) AS rows_removed,
       rows_added - rows_removed AS rows_kept
FROM (SELECT unnest(['customers', 'codes', 'accounts', 'monthly_facts', 'account_summaries',
                     'transactions', 'extensions', 'reviews', 'parties', 'party_subtypes'])
             AS table_name)
LEFT JOIN added USING (table_name)
LEFT JOIN migrate_customer_profiles created ON created.target_no = added.target_no
GROUP BY table_name
