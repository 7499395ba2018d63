-- The reciprocal is taken in whole numbers, because DuckDB divides decimals as floats.
SELECT code AS currency, q.updated AS rate_date,
       CASE WHEN kind = 'M/D'
            THEN ((20000000000000000 + micros) // (2 * micros))::DECIMAL(28, 0) * 0.0000000001
            ELSE q.rate END::DECIMAL(18, 10) AS usd_rate
FROM (
  SELECT *, (q.rate::DECIMAL(28, 6) * 1000000)::BIGINT AS micros
  FROM (SELECT *, unnest(rates) AS q, generate_subscripts(rates, 1) AS pos FROM code_lookup)
)
WHERE code_set = 'CURRENCY' AND kind IS NOT NULL
  AND q.rate_type = 'DBU' AND q.updated IS NOT NULL AND q.rate > 0
QUALIFY row_number() OVER (PARTITION BY code ORDER BY q.updated DESC, pos DESC) = 1
