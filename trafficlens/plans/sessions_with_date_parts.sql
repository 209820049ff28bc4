-- Sessions with their calendar date and time of day.
SELECT *, CAST(created_at AS DATE) AS created_date, strftime(created_at, '%H:%M:%S') AS created_time
FROM web_sessions
