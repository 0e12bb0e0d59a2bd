-- uses: alert_trace, reading_evaluate, device_rules_load
SELECT reading_id, device_key, object_id, contract, reading_value,
       strftime(timezone('Europe/Warsaw', timezone('UTC', polled_at)), '%Y-%m-%d-%H.%M.%S')
           AS reg_date,
       replace(replace(coalesce(template, 'URGENT! Auto ticket. Device={name} Value={value}'),
                       '{name}', device_name),
               '{value}', regexp_replace(reading_value::VARCHAR, '\.0$', '')) AS err_descr,
       if(alert_type = 'BINARY', 'IOT binary state abnormal',
          'IOT threshold exceeded (' || if(alert_type = 'THRESHOLD:UP', 'Up ', 'Down ')
              || regexp_replace(limit_value::VARCHAR, '\.0$', '') || ')') AS err_descr_lo
FROM alert_trace
JOIN reading_evaluate USING (reading_id, device_key)
JOIN device_rules_load USING (device_key)
WHERE decision = 'ALERT'
