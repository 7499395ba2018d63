-- uses: staged_customers
SELECT * FROM staged_customers WHERE action IN ('UPDATE', 'INSERT', 'UPDATE2')
