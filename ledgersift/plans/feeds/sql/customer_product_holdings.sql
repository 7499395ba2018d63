SELECT *, deposit_count > 0 OR facility_count > 0 AS has_products
FROM (
  SELECT customer_seq,
         (SELECT count(*) FROM core_account a
          WHERE a.customer_seq = c.customer_seq AND kind IN ('CASH', 'TIME') AND case_status = '01'
         ) AS deposit_count,
         (SELECT count(*) FROM facility_node n JOIN facility_node p ON p.node_id = n.parent_id
          WHERE n.customer_seq = c.customer_seq AND n.node_type = '2' AND n.status = '1'
            AND (p.subject NOT IN ('2000', '2100', '4000', '4100')
                 OR regexp_full_match(n.subject, '\d{4}')
                    AND (n.subject BETWEEN '9403' AND '9412' OR n.subject BETWEEN '9415' AND '9417'
                         OR n.subject BETWEEN '9419' AND '9427'))
            AND (n.facility_status IN ('04', '05')
                 OR (n.facility_status IN ('20', '40') AND n.outstanding <> 0))
         ) AS facility_count
  FROM core_customer c WHERE source_system = 'CORE'
)
