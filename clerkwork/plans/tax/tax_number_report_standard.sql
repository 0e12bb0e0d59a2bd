-- uses: tax_number_report, tax_rule_set_diff
SELECT report.*
FROM tax_number_report report ANTI JOIN tax_rule_set_diff USING (party_type, party_id)
UNION ALL
SELECT party_id, party_name, party_type, country_code, association_no, 'VAT_CHECKSUM_FAIL',
       country_code || ' VAT: checksum fail'
FROM tax_rule_set_diff JOIN party_info USING (party_type, party_id)
WHERE standard_ok = 'N' AND party_id NOT LIKE 'P%'
