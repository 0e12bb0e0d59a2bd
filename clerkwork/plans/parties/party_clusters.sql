-- uses: party_tax_keys
WITH RECURSIVE pieces AS (
    SELECT party_type || ':' || party_id AS party,
           unnest(regexp_split_to_array(upper(contact.comm_value), '[;, \t\r\n]')) AS link
    FROM (SELECT *, unnest(comm_methods) AS contact FROM party_info)
), uses AS (
    FROM pieces WHERE contains(link, '@')
    UNION
    SELECT party_type || ':' || party_id, country_code || ' ' || tax_number FROM party_tax_keys
), linked AS (
    SELECT DISTINCT a.party AS one, b.party AS other FROM uses a JOIN uses b USING (link)
), reach AS (
    SELECT party_type, party_id, party_type || ':' || party_id AS member FROM party_info
    UNION
    SELECT party_type, party_id, other FROM reach JOIN linked ON member = one
)
SELECT party_type, party_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
