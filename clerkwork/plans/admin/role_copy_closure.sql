-- uses: role_grants_unify, accepted_copy_requests
-- No shortest chain is longer than the installation has requests, which ends the cycles.
WITH RECURSIVE requests AS (
    SELECT *, count(*) OVER (PARTITION BY install_id) AS longest FROM accepted_copy_requests
), held AS (
    SELECT install_id, user_name, role_name, 0 AS steps FROM role_grants_unify
    UNION
    SELECT held.install_id, dst_user, role_name, steps + 1
    FROM held JOIN requests r ON r.install_id = held.install_id AND src_user = user_name
    WHERE steps < longest
)
SELECT install_id, user_name, role_name, min(steps) AS hops
FROM held
GROUP BY ALL
HAVING hops > 0
