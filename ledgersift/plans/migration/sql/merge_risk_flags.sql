-- uses: staged_risks
SELECT target_no, if(bool_or(m.ext IS NOT NULL), 'UPDATE', 'INSERT') AS operation,
       bit_or(coalesce(r.flag_mask, 0) | coalesce(m.ext.flag_mask, 0)) AS flag_mask,
       bool_or(list_bool_or([r.bearer_shares, m.ext.bearer_shares])) AS bearer_shares,
       if(bool_or(r.answer), true, any_value(m.answer)) AS answer
FROM staged_risks r LEFT JOIN customer_master m ON m.customer_key = master_key
GROUP BY target_no
