SELECT *, if(length(branch) <= 4, lpad(branch, 4, '0'), NULL) AS branch_nbr, opened AS opening_date,
       '20260630' AS processing_date
FROM core_account
