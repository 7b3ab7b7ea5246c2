WITH asked AS (
  SELECT load_id, substr(message, instr(message, 'dbfs:/lib-backups/')) AS file, count(DISTINCT unique_identifier) AS n_messages
  FROM import_audit WHERE starts_with(message, 'IMPORT_LOCATION : ') AND NOT starts_with(message, 'IMPORT_LOCATION : REMOTE_REPO')
    AND contains(message, 'dbfs:/lib-backups/') GROUP BY ALL),
copies AS (
  SELECT *, replace(dst, ' ', '_') AS file,
         row_number() OVER (PARTITION BY replace(dst, ' ', '_') ORDER BY finished_at DESC, outcome_id DESC) AS rn
  FROM copy_outcomes)
SELECT a.load_id, a.file, a.n_messages, c.dst, c.error,
       CASE WHEN c.dst IS NULL THEN 'never_copied' WHEN c.outcome <> 'copied' THEN 'copy_failed'
            WHEN c.dst <> a.file THEN 'renamed' ELSE 'available' END AS cause
FROM asked a LEFT JOIN copies c ON c.file = a.file AND c.rn = 1
