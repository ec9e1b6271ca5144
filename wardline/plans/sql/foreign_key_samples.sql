-- Patient ids of each series with no patients row: count and the ten smallest.
WITH pids AS (SELECT DISTINCT patient_id FROM patients),
miss AS (
  SELECT 'R22' AS rule_id, 'vitals' AS table_name, patient_id
  FROM (SELECT DISTINCT patient_id FROM vitals WHERE patient_id IS NOT NULL) c
  WHERE patient_id NOT IN (SELECT patient_id FROM pids WHERE patient_id IS NOT NULL)
  UNION ALL
  SELECT 'R38', 'labs', patient_id
  FROM (SELECT DISTINCT patient_id FROM labs WHERE patient_id IS NOT NULL) c
  WHERE patient_id NOT IN (SELECT patient_id FROM pids WHERE patient_id IS NOT NULL)
), rules(rule_id, table_name) AS (VALUES ('R22', 'vitals'), ('R38', 'labs'))
SELECT r.rule_id, r.table_name,
       CAST(count(m.patient_id) AS BIGINT) AS n_violations,
       coalesce(list_slice(list_sort(list(m.patient_id) FILTER (WHERE m.patient_id IS NOT NULL)), 1, 10), []) AS sample_ids
FROM rules r LEFT JOIN miss m USING (rule_id)
GROUP BY r.rule_id, r.table_name
