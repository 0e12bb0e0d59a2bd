WITH customers AS (
    SELECT party_id, party_name, trim(eori_no, E' \t\n\f\r' || chr(11)) AS eori_no
    FROM party_info
    WHERE party_type = 'CUSTOMER'
)
SELECT *, 'https://customs.example/eori_validation.jsp?Lang=en&Expand=true&EoriNumb='
       || url_encode(eori_no).replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS link
FROM customers
WHERE eori_no <> ''
