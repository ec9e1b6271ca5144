-- Per patient of the merged vitals: rising oxygen-support steps, the first one's hour, the top device.
WITH v AS (
  SELECT * FROM vitals WHERE hour_from_admission IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id, hour_from_admission ORDER BY charted_at DESC, heart_rate DESC, respiratory_rate DESC, spo2_pct DESC, temperature_c DESC, systolic_bp DESC, diastolic_bp DESC, oxygen_device DESC, oxygen_flow DESC, mobility_score DESC, nurse_alert DESC NULLS LAST) = 1
), r AS (
  SELECT patient_id, hour_from_admission,
         CASE lower(trim(oxygen_device)) WHEN 'none' THEN 0 WHEN 'nasal' THEN 1 WHEN 'mask' THEN 2
              WHEN 'hfnc' THEN 3 WHEN 'niv' THEN 4 END AS lvl
  FROM v
), s AS (
  SELECT patient_id, hour_from_admission, lvl,
         lvl > lag(lvl) OVER (PARTITION BY patient_id ORDER BY hour_from_admission) AS rise
  FROM r WHERE lvl IS NOT NULL
)
SELECT patient_id, CAST(count(*) FILTER (WHERE rise) AS INTEGER) AS n_escalations,
       min(hour_from_admission) FILTER (WHERE rise) AS first_escalation_hour,
       (['none', 'nasal', 'mask', 'hfnc', 'niv'])[max(lvl) + 1] AS max_device
FROM s GROUP BY patient_id
