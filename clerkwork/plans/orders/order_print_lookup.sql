-- uses: erp_fields
WITH archive AS (
    SELECT *, try_cast(regexp_extract(f['RESULT_KEY'], '^[+-]?\d+$') AS BIGINT) AS result_key,
           try_cast(regexp_extract(f['PRINT_JOB_ID'], '^[+-]?\d+$') AS BIGINT) AS job
    FROM erp_fields
), prints AS (
    SELECT DISTINCT install_id, result_key, f['PARAMETER_VALUE'] AS run_tag
    FROM archive
    WHERE source_table = 'archive_parameter' AND f['PARAMETER_NAME'] = 'RUN_TAG'
      AND result_key IS NOT NULL
)
SELECT order_no, count(DISTINCT install_id || '/' || result_key) AS print_count,
       min(job) FILTER (source_table = 'print_job_contents') AS print_job_id,
       first(f['PDF'] ORDER BY install_id, result_key, objid)
           FILTER (source_table = 'pdf_archive' AND f['PDF'] IS NOT NULL) AS pdf_base64
FROM purchase_orders
LEFT JOIN prints USING (run_tag)
LEFT JOIN archive USING (install_id, result_key)
GROUP BY order_no
