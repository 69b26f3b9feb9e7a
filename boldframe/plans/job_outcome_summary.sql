SELECT stage, exit_code, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT ON (job_id) job_id, stage, exit_code FROM job_outcomes) GROUP BY ALL
