-- Applications per cleaned status with the first and latest application date.
SELECT status,
       count(*) AS applications,
       min(application_date) AS first_application,
       max(application_date) AS latest_application
FROM applications
GROUP BY status
ORDER BY applications DESC, status
