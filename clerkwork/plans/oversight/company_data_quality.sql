-- uses: party_property_pivot, tax_number_report, tax_number_unchecked
SELECT company, party_type, count(*) AS identities, count(validation_status) AS tax_findings,
       count(reason) AS unchecked, count(*) FILTER (country IN ('POLAND', 'POLSKA')) AS polish,
       count(*) FILTER (country IN ('POLAND', 'POLSKA') AND regon IS NULL) AS missing_regon,
       count(*) FILTER (country IN ('POLAND', 'POLSKA') AND krs IS NULL) AS missing_krs
FROM party_property_pivot
JOIN party_info USING (party_type, party_id)
LEFT JOIN tax_number_report USING (party_type, party_id)
LEFT JOIN tax_number_unchecked USING (party_type, party_id)
GROUP BY ROLLUP (company, party_type)
