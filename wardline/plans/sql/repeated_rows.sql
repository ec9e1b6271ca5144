-- Rows, distinct rows and exact repeats of each raw table.
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_distinct,
       (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_repeats
UNION ALL
SELECT 'vitals', (SELECT count(*) FROM vitals), (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals)),
       (SELECT count(*) FROM vitals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals))
UNION ALL
SELECT 'labs', (SELECT count(*) FROM labs), (SELECT count(*) FROM (SELECT DISTINCT * FROM labs)),
       (SELECT count(*) FROM labs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labs))
UNION ALL
SELECT 'cohort_members', (SELECT count(*) FROM cohort_members),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_members)),
       (SELECT count(*) FROM cohort_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_members))
