-- uses: role_grants_unify
SELECT install_id, min(user_name) AS model_user, role_names, count(*) AS user_count
FROM (
    SELECT install_id, user_name, list(role_name ORDER BY role_name) AS role_names
    FROM role_grants_unify
    GROUP BY ALL
)
GROUP BY ALL
