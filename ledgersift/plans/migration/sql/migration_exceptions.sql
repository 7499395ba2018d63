-- uses: staged_customers
SELECT source_key, source_no, target_no, action,
       if(action = 'TAKEN', 'The target already has a customer with this number',
          'Another staged customer is mapped onto this number') AS reason,
       full_name, coalesce(len(accounts), 0)::INT AS accounts
FROM staged_customers WHERE action IN ('TAKEN', 'CLAIMED')
