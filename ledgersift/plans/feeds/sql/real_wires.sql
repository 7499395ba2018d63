SELECT * FROM core_txn
WHERE kind IN ('WIRE_IN', 'WIRE_OUT') AND record_type = 'M' AND status <> 'AMENDMENT'
