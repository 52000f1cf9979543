-- Submitted applications per day of the week, Monday first.
SELECT date_format(any_value(application_date), 'EEEE') AS weekday,
       count(*) AS count,
       extract(DAYOFWEEK_ISO FROM application_date)::bigint AS sort_order
FROM applications
WHERE status != 'open' AND application_date IS NOT NULL
GROUP BY sort_order
ORDER BY sort_order
