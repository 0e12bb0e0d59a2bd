-- uses: party_tax_keys
SELECT country_code, tax_number,
       count(*) FILTER (party_type = 'CUSTOMER') AS customers,
       count(*) FILTER (party_type = 'SUPPLIER') AS suppliers,
       len(list_distinct(flatten(list(coalesce(companies, []))))) AS companies,
       min(party_name) AS first_name
FROM party_tax_keys
GROUP BY ALL
HAVING count(*) > 1
