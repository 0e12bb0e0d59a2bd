SELECT supplier_id, regexp_replace(tax_id_number, '[^0-9]', '', 'g') AS paid_tax_id,
       regexp_replace(association_no, '[^0-9]', '', 'g') AS master_tax_id,
       count(*) AS item_count, min(check_date) AS first_date, max(check_date) AS last_date
FROM payment_items JOIN party_info ON party_type = 'SUPPLIER' AND party_id = supplier_id
WHERE paid_tax_id <> '' AND master_tax_id <> '' AND paid_tax_id <> master_tax_id
GROUP BY ALL
