-- uses: migrate_accounts, migrate_monthly_facts, migrate_account_summaries, migrate_transactions
-- uses: merge_risk_profile, merge_related_parties, migrate_list_entries
SELECT step, module, 'N' AS error_flag, row_count, 'completed' AS message
FROM (VALUES
  (1, 'CIF', (SELECT count(*) FROM mapped_customers)),
  (2, 'ACCT', (SELECT count(*) FROM migrate_accounts)),
  (3, 'TRXN', (SELECT count(*) FROM migrate_monthly_facts)
            + (SELECT count(*) FROM migrate_account_summaries)
            + (SELECT count(*) FROM migrate_transactions)),
  (4, 'CUST_NP', (SELECT count(*) FROM merge_risk_profile)),
  (5, 'RP_NP', (SELECT count(*) FROM merge_related_parties WHERE operation <> 'KEEP')),
  (6, 'SPEC', (SELECT count(*) FROM migrate_list_entries))
) AS calls(step, module, row_count)
UNION ALL
SELECT 7, 'OTHER', 'Y', 0, 'no such module; the modules are CIF, ACCT, TRXN, CUST_NP, RP_NP, SPEC'
