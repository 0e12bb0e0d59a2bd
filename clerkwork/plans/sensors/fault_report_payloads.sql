-- uses: sensor_alerts
SELECT reading_id,
       regexp_replace(array_to_string(list_transform(
           [['REG_DATE', reg_date], ['CONTRACT', contract], ['REPORTED_BY', 'WORKER1'],
            ['REPORTED_BY_ID', 'WORKER1'], ['ERR_DESCR', err_descr], ['ORG_CODE', 'ADM'],
            ['MCH_CODE', object_id], ['MCH_CODE_CONTRACT', contract],
            ['ERR_DESCR_LO', err_descr_lo], ['SOURCE_ID', ''], ['SOURCE', ''],
            ['PM_TYPE', 'Separate Action'], ['CONNECTION_TYPE_DB', 'EQUIPMENT']],
           lambda pair: pair[1] || chr(31) || pair[2] || chr(30)), ''),
           '\x1e+', chr(30), 'g') AS attr,
       'DO' AS call_mode
FROM sensor_alerts
