-- Patient ids present in only one of each series and the patients table.
WITH pids AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
vids AS (SELECT DISTINCT patient_id FROM vitals WHERE patient_id IS NOT NULL),
lids AS (SELECT DISTINCT patient_id FROM labs WHERE patient_id IS NOT NULL),
cov AS (
  SELECT 'R47' AS rule_id, 'vitals' AS table_name,
         (SELECT count(*) FROM vids WHERE patient_id NOT IN (SELECT patient_id FROM pids)) AS s,
         (SELECT count(*) FROM pids WHERE patient_id NOT IN (SELECT patient_id FROM vids)) AS p
  UNION ALL
  SELECT 'R48', 'labs',
         (SELECT count(*) FROM lids WHERE patient_id NOT IN (SELECT patient_id FROM pids)),
         (SELECT count(*) FROM pids WHERE patient_id NOT IN (SELECT patient_id FROM lids))
)
SELECT rule_id, table_name, CAST(s + p AS BIGINT) AS n_violations,
       CAST(s AS BIGINT) AS series_only, CAST(p AS BIGINT) AS patients_only
FROM cov
