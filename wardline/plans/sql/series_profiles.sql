-- Per series and patient: all rows, least and greatest non-null hour.
SELECT 'vitals' AS table_name, patient_id, CAST(count(*) AS BIGINT) AS n_rows,
       min(hour_from_admission) AS first_hour, max(hour_from_admission) AS last_hour
FROM vitals WHERE patient_id IS NOT NULL GROUP BY patient_id
UNION ALL
SELECT 'labs', patient_id, CAST(count(*) AS BIGINT), min(hour_from_admission), max(hour_from_admission)
FROM labs WHERE patient_id IS NOT NULL GROUP BY patient_id
