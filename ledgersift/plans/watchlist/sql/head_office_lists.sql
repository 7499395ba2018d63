-- uses: watchlist_ownership_list, watchlist_identifier_list, watchlist_jurisdiction_list
SELECT 'GLOBAL' AS store, 1 AS group_no, * FROM watchlist_primary_list
UNION ALL BY NAME SELECT 'GLOBAL' AS store, 27 AS group_no, * FROM watchlist_ownership_list
UNION ALL BY NAME SELECT 'GLOBAL' AS store, 10 AS group_no, * FROM watchlist_identifier_list
UNION ALL BY NAME SELECT 'BRANCH' AS store, 5 AS group_no, * FROM watchlist_jurisdiction_list
