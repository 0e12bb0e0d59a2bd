-- uses: tax_core_digits
SELECT party_type, party_id, country_code, core,
       if(CASE country_code
              WHEN 'DE' THEN d[9] = (11 - list_reduce(
                  d[1:8], lambda p, x: 2 * if((x + p) % 10 = 0, 10, (x + p) % 10) % 11, 10)) % 10
              WHEN 'IT' THEN d[11] = list_sum(list_transform(
                  d[1:10], lambda x, i: if(i % 2 = 1, x, if(x > 4, 2 * x - 9, 2 * x)))) % 10
              ELSE 0 = list_sum(list_transform(
                  d, lambda x, i: if(i % 2 = 0, x, if(x > 4, 2 * x - 9, 2 * x)))) % 10
          END, 'Y', 'N') AS checksum_ok
FROM tax_core_digits
WHERE country_code IN ('DE', 'IT', 'SE')
