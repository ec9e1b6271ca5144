-- Hours 0 .. los_hours - 1 of each patient's latest version not covered by vitals, labs or both.
WITH p AS (
  SELECT patient_id, los_hours FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), grid AS (
  SELECT patient_id, CAST(unnest(range(0, los_hours)) AS INTEGER) AS hour_from_admission
  FROM p WHERE los_hours IS NOT NULL AND los_hours > 0
), vk AS (SELECT DISTINCT patient_id, hour_from_admission FROM vitals),
lk AS (SELECT DISTINCT patient_id, hour_from_admission FROM labs)
SELECT g.patient_id, g.hour_from_admission,
       CASE WHEN vk.patient_id IS NULL AND lk.patient_id IS NULL THEN 'both'
            WHEN vk.patient_id IS NULL THEN 'vitals' ELSE 'labs' END AS missing_in
FROM grid g
LEFT JOIN vk ON vk.patient_id = g.patient_id AND vk.hour_from_admission = g.hour_from_admission
LEFT JOIN lk ON lk.patient_id = g.patient_id AND lk.hour_from_admission = g.hour_from_admission
WHERE vk.patient_id IS NULL OR lk.patient_id IS NULL
