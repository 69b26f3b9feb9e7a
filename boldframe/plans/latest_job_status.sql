WITH att AS (
    SELECT DISTINCT ON (job_id) job_id, stage,
           regexp_replace(config['subject_id'], '[^A-Za-z0-9]', '', 'g') AS subject,
           coalesce(config['visit'], config['viscode']) AS visit, exit_code, error, finished_at
    FROM job_outcomes
),
latest0 AS (
    SELECT stage, subject, visit, CAST(count(*) AS BIGINT) AS attempts,
           arg_max({'j': job_id, 'e': exit_code, 'r': error}, (finished_at, job_id)) AS l
    FROM att GROUP BY ALL
),
latest AS (
    SELECT stage, subject, visit, attempts, l.j AS last_job_id, l.e AS exit_code, l.r AS error FROM latest0
)
SELECT *, coalesce(exit_code = 0, false) AS succeeded FROM latest
