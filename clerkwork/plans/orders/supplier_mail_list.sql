WITH contacts AS (
    SELECT party_id, contact.comm_value,
           trim(contact.comm_value, E' \t\n\f\r' || chr(11)) AS trimmed
    FROM (SELECT *, unnest(comm_methods) AS contact FROM party_info)
    WHERE party_type = 'SUPPLIER' AND contact.comm_name = 'PO_MAIL' AND trimmed <> ''
), texts AS (
    SELECT party_id, string_agg(trimmed, ';' ORDER BY comm_value) AS mail_to,
           regexp_split_to_array(mail_to, '[;, \t\r\n]') AS pieces
    FROM contacts
    GROUP BY party_id
), first_spellings AS (
    FROM (SELECT party_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n FROM texts)
    WHERE contains(piece, '@')
    QUALIFY n = min(n) OVER (PARTITION BY party_id, upper(piece))
), lists AS (
    SELECT party_id, list(piece ORDER BY n) AS found FROM first_spellings GROUP BY party_id
)
SELECT party_id AS supplier_id, mail_to, coalesce(found, []) AS recipients
FROM party_info LEFT JOIN texts USING (party_id) LEFT JOIN lists USING (party_id)
WHERE party_type = 'SUPPLIER'
