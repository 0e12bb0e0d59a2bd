-- uses: rates_export
SELECT * REPLACE (
    CASE currency_code WHEN 'JPY' THEN 1 WHEN 'IDR' THEN 10000 ELSE conv_factor END AS conv_factor)
FROM rates_export
WHERE table_id <> 'A' OR currency_code IN ('EUR', 'USD', 'JPY')
