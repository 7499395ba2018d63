-- uses: staged_risks
SELECT target_no, sum(DISTINCT flag_mask)::BIGINT AS summed_mask,
       bit_or(flag_mask::BIGINT) AS combined_mask,
       xor(summed_mask, combined_mask) & combined_mask AS lost_bits,
       xor(summed_mask, combined_mask) & summed_mask AS invented_bits
FROM staged_risks
GROUP BY target_no
HAVING summed_mask <> combined_mask
