-- uses: party_property_pivot
SELECT regexp_replace(upper(regexp_replace(association_no, '[ -]', '', 'g')), '^PL', '') AS nip,
       count(*) AS gap_identities
FROM party_property_pivot JOIN party_info USING (party_type, party_id)
WHERE has_gap AND regexp_full_match(nip, '[0-9]{10}')
  AND try_cast(nip[10] AS INT) = list_sum(list_transform(
      [6, 5, 7, 2, 3, 4, 5, 6, 7], lambda w, i: w * try_cast(nip[i] AS INT))) % 11
GROUP BY nip
