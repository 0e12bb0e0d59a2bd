-- uses: registry_candidates, registry_cache_load
SELECT nip, CASE WHEN fresh THEN 'CACHED' WHEN NOT fresh THEN 'EXPIRED' ELSE 'NEW' END AS route,
       status AS cached_status, checked_at
FROM registry_candidates LEFT JOIN registry_cache_load USING (nip)
