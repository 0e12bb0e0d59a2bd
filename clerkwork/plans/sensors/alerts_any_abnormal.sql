-- uses: reading_streaks
SELECT reading_id, device_key, polled_at, reading_value,
       count(*) OVER whole_spell AS spell_readings,
       max(streak) OVER whole_spell < 5 AS missed_by_default
FROM reading_streaks
WHERE abnormal
WINDOW whole_spell AS (PARTITION BY device_key, spell)
QUALIFY place = 5
