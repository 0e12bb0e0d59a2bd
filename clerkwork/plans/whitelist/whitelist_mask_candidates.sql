-- uses: whitelist_masks
SELECT objid, mask,
       array_to_string(list_transform(
           range(1, 27), lambda i: if(mask[i] = 'Y', account[i], mask[i])), '') AS masked_account
FROM (SELECT *, regexp_replace(address_id, '[^0-9]', '', 'g') AS account FROM payment_items)
JOIN whitelist_masks ON list_date = check_date
WHERE length(account) = 26 AND account[3:10] LIKE translate(mask[3:10], 'XY', '__')
