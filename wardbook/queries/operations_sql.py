"""The task outcome queries in plain SQL."""

from wardbook.queries.common_sql import NOW, DISTINCT_OUTCOMES

SUCCESSFUL_LOADS = AUDIT_SUCCESS_LOG = f"""
SELECT outcome_id, job_id, run_at,
    printf('Task %s in DAG %s succeeded on %s.', task_id, job_id, strftime(run_at, '%Y-%m-%d %H:%M:%S')) AS message,
    facility_id, facility_name
FROM {DISTINCT_OUTCOMES} WHERE status = 'succeeded' AND task_id LIKE 'load%'
"""

FAILED_TASKS = AUDIT_FAILURE_LOG = f"""
SELECT outcome_id, task_id, job_id, run_at, coalesce(error_message, 'None') AS error_message, retry_count,
    facility_id, facility_name
FROM {DISTINCT_OUTCOMES} WHERE status = 'failed'
"""

FAILURE_ALERTS = f"""
SELECT outcome_id, run_id, task_id, task_id || ' failed in ' || job_id AS subject,
    concat_ws(chr(10), strftime(run_at, 'The run of %Y-%m-%d %H:%M:%S needs attention.'), 'Table: ' || table_name,
              'Facility: ' || facility_id, 'Retries: ' || retry_count, 'Error: ' || error_message) AS body
FROM {DISTINCT_OUTCOMES} o
WHERE status = 'failed' AND NOT EXISTS (
    FROM task_outcomes n WHERE n.run_id = o.run_id AND n.task_id = o.task_id AND n.outcome_id > o.outcome_id)
"""

TASK_FAILURE_STREAKS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (status = 'succeeded') OVER w AS successes, lead(run_at) OVER w AS next_at
    FROM {DISTINCT_OUTCOMES} WHERE status IN ('succeeded', 'failed')
    WINDOW w AS (PARTITION BY job_id, task_id, table_name, facility_id ORDER BY run_at, outcome_id))
SELECT first(outcome_id ORDER BY run_at, outcome_id) AS first_outcome_id, job_id, task_id, table_name, facility_id,
    min(run_at) AS started_at, count(*) AS failures, first(error_message ORDER BY run_at, outcome_id) AS first_error,
    last(next_at ORDER BY run_at, outcome_id) AS recovered_at
FROM marked WHERE status = 'failed' GROUP BY job_id, task_id, table_name, facility_id, successes
"""

FAILURE_SIGNATURES = f"""
SELECT job_id, coalesce(nullif(trim(regexp_replace(headline, '[0-9]+', '#', 'g'), ' '), ''), '(none)') AS signature,
    count(*) AS failures, count(DISTINCT run_id) AS runs, min(run_at) AS first_seen, max(run_at) AS last_seen
FROM (SELECT *, split_part(split_part(error_message, chr(10), 1), chr(13), 1) AS headline FROM {DISTINCT_OUTCOMES})
WHERE status = 'failed' GROUP BY ALL
"""

LOAD_COUNT_RECONCILIATION = f"""
WITH final AS (SELECT * FROM {DISTINCT_OUTCOMES} QUALIFY outcome_id = max(outcome_id) OVER (PARTITION BY run_id, task_id)),
expected AS (
    SELECT run_id, job_id, row_count AS exported_rows,
        unnest(if(job_id = 'replication', ['load_primary', 'load_secondary'], ['load'])) AS task_id
    FROM final f WHERE f.task_id = 'export' AND status = 'succeeded')
SELECT run_id, task_id, e.job_id, exported_rows, row_count AS loaded_rows,
    CASE WHEN outcome_id IS NULL THEN 'missing' WHEN status = 'failed' THEN 'failed'
         WHEN exported_rows IS NULL OR row_count IS NULL THEN 'unknown'
         WHEN row_count < exported_rows THEN 'short' WHEN row_count > exported_rows THEN 'excess'
         ELSE 'equal' END AS verdict
FROM expected e LEFT JOIN final USING (run_id, task_id)
"""

REPLICATION_FRESHNESS = f"""
WITH loads AS (
    SELECT * FROM {DISTINCT_OUTCOMES}
    WHERE job_id = 'replication' AND table_name IS NOT NULL AND target IS NOT NULL AND run_at <= {NOW}),
good AS (
    SELECT table_name, target, max(run_at) AS last_good_at, max(gap) // 60000000 AS longest_gap_minutes
    FROM (SELECT *,
              epoch_us(run_at) - epoch_us(lag(run_at) OVER (PARTITION BY table_name, target ORDER BY run_at)) AS gap
          FROM (SELECT DISTINCT table_name, target, run_at FROM loads WHERE status IN ('succeeded', 'skipped')))
    GROUP BY ALL)
SELECT table_name, target, last_good_at, (epoch_us({NOW}) - epoch_us(last_good_at)) // 60000000 AS lag_minutes,
    longest_gap_minutes, count(*) FILTER (status = 'failed') AS failures,
    count(*) FILTER (status = 'failed' AND (last_good_at IS NULL OR run_at > last_good_at)) AS failures_since
FROM loads LEFT JOIN good USING (table_name, target) GROUP BY ALL
"""
