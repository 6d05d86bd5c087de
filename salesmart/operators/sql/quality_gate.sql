SELECT count(*) AS checks_run,
       count(*) FILTER (WHERE failures > 0) AS checks_failed,
       count(*) FILTER (WHERE failures > 0) = 0 AS passed
FROM quality
