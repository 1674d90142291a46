-- Chart rows with their time and date, both null where date_time is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
             AND NOT starts_with(date_time, '0000')
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS seen_at,
       seen_at::DATE AS chart_day
FROM chart_rows
