-- uses: merge_risk_flags
SELECT DISTINCT source_key, r.flag_mask AS expected_mask, target_no, f.flag_mask AS actual_mask,
       (SELECT count(DISTINCT x.flag) FROM key_xref x
        WHERE x.kind = 'CUSTOMER' AND x.flag IN ('1', '2')
          AND upper(rtrim(x.target_no, ' ')) = r.target_no) = 2 AS both_flags
FROM staged_risks r JOIN merge_risk_flags f USING (target_no)
WHERE r.flag = '2' AND r.flag_mask <> f.flag_mask
