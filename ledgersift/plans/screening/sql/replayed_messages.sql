SELECT *, if(created::DATE = DATE '2026-07-01', 'A', 'B') AS run
FROM payment_message WHERE created::DATE IN (DATE '2026-07-01', DATE '2026-07-02')
