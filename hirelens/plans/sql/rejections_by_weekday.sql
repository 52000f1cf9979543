-- Rejections per day of the week on which they came, Monday first.
SELECT date_format(any_value(end_date), 'EEEE') AS weekday,
       count(*) AS count,
       extract(DAYOFWEEK_ISO FROM end_date)::bigint AS sort_order
FROM applications
WHERE status = 'rejected' AND end_date IS NOT NULL
GROUP BY sort_order
ORDER BY sort_order
