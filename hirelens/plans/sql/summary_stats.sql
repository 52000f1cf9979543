-- The campaign in one row: its first and last application date and how many notes have which status.
SELECT min(application_date) AS first_submission,
       max(application_date) AS latest_submission,
       count_if(status != 'open') AS total_submitted,
       count_if(status = 'rejected') AS total_rejected,
       count_if(status = 'ghosted') AS total_ghosted,
       count_if(status = 'interviewing') AS total_interviewing,
       count_if(status = 'waiting') AS total_waiting,
       count_if(status = 'open') AS total_open
FROM applications
