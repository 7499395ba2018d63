-- uses: conformed_wires
SELECT * FROM conformed_wires WHERE txn_date = '20260630'
