-- uses: erp_fields
SELECT DISTINCT install_id, f['SRC_USER'] AS src_user, f['DST_USER'] AS dst_user
FROM erp_fields
WHERE source_table = 'role_copy_request' AND upper(src_user) <> upper(dst_user)
