-- uses: erp_fields
WITH grant_rows AS (FROM erp_fields WHERE source_table = 'user_role'),
filled AS (
    SELECT install_id, list_distinct(flatten(list(map_keys(f)))) AS names
    FROM grant_rows
    GROUP BY install_id
), chosen AS (
    SELECT install_id,
           list_filter(['USER_NAME', 'IDENTITY', 'USER_ID', 'USERNAME'],
                       lambda n: list_contains(names, n))[1] AS user_field,
           list_filter(['ROLE', 'PERMISSION_SET', 'ROLE_NAME', 'PERM_SET'],
                       lambda n: list_contains(names, n))[1] AS role_field
    FROM filled
)
SELECT DISTINCT install_id, f[user_field] AS user_name, f[role_field] AS role_name, user_field,
       role_field
FROM grant_rows JOIN chosen USING (install_id)
WHERE user_name IS NOT NULL AND role_name IS NOT NULL
