-- For each row of the panel the latest vitals and labs that were charted by the end of its hour.
-- Rows that tie in hour and charting time are chosen by their values.
WITH latest AS (
  SELECT patient_id, admitted_at FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
),
wanted AS (
  SELECT panel.*, admitted_at + to_hours(hour_from_admission + 1) AS decided_at
  FROM panel JOIN latest USING (patient_id)
  WHERE admitted_at IS NOT NULL
),
v AS (
  SELECT w.patient_id, w.hour_from_admission AS t, x.* EXCLUDE (patient_id)
  FROM wanted w JOIN vitals x
    ON x.patient_id = w.patient_id AND x.hour_from_admission <= w.hour_from_admission AND x.charted_at <= w.decided_at
  QUALIFY row_number() OVER (
    PARTITION BY w.patient_id, w.hour_from_admission
    ORDER BY x.hour_from_admission DESC, x.charted_at DESC,
           x.heart_rate DESC NULLS LAST,
           x.respiratory_rate DESC NULLS LAST,
           x.spo2_pct DESC NULLS LAST,
           x.temperature_c DESC NULLS LAST,
           x.systolic_bp DESC NULLS LAST,
           x.diastolic_bp DESC NULLS LAST,
           x.oxygen_device DESC NULLS LAST,
           x.oxygen_flow DESC NULLS LAST,
           x.mobility_score DESC NULLS LAST,
           x.nurse_alert DESC NULLS LAST) = 1
),
l AS (
  SELECT w.patient_id, w.hour_from_admission AS t, x.* EXCLUDE (patient_id)
  FROM wanted w JOIN labs x
    ON x.patient_id = w.patient_id AND x.hour_from_admission <= w.hour_from_admission AND x.charted_at <= w.decided_at
  QUALIFY row_number() OVER (
    PARTITION BY w.patient_id, w.hour_from_admission
    ORDER BY x.hour_from_admission DESC, x.charted_at DESC,
           x.wbc_count DESC NULLS LAST,
           x.lactate DESC NULLS LAST,
           x.creatinine DESC NULLS LAST,
           x.crp_level DESC NULLS LAST,
           x.hemoglobin DESC NULLS LAST,
           x.sepsis_risk_score DESC NULLS LAST) = 1
)
SELECT w.patient_id, w.hour_from_admission, w.decided_at,
       v.heart_rate, v.respiratory_rate, v.spo2_pct, v.temperature_c, v.systolic_bp, v.diastolic_bp, v.oxygen_device, v.oxygen_flow, v.mobility_score, v.nurse_alert,
       l.wbc_count, l.lactate, l.creatinine, l.crp_level, l.hemoglobin, l.sepsis_risk_score,
       w.hour_from_admission - v.hour_from_admission AS vitals_age_hours,
       w.hour_from_admission - l.hour_from_admission AS labs_age_hours,
       w.age, w.gender, w.comorbidity_index, w.admission_type, w.deterioration_next_12h
FROM wanted w
LEFT JOIN v ON v.patient_id = w.patient_id AND v.t = w.hour_from_admission
LEFT JOIN l ON l.patient_id = w.patient_id AND l.t = w.hour_from_admission
