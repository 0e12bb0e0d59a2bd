SELECT DISTINCT reading_id,
       if(regexp_matches(body, '[0-9]'), regexp_extract_all(body, '[0-9.\-]+')[-1],
          coalesce(trim(body, E' \t\n\f\r' || chr(11)), '')) AS token,
       CASE WHEN regexp_full_match(token, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN if(try_cast(token AS DOUBLE) = 0, 0, try_cast(token AS DOUBLE))
       END AS reading_value
FROM sensor_readings
WHERE http_status BETWEEN 200 AND 299
