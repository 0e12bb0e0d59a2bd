-- uses: role_grants_unify, accepted_copy_requests
SELECT r.install_id, src_user, dst_user, role_name,
       if(EXISTS (FROM role_grants_unify held
                  WHERE held.install_id = r.install_id AND held.user_name = dst_user
                    AND held.role_name = g.role_name), 'SKIP', 'GRANT') AS outcome
FROM accepted_copy_requests r
JOIN role_grants_unify g ON g.install_id = r.install_id AND user_name = src_user
