-- The hourly panel: vitals x labs on (patient, hour), the latest patient version, the 12-hour label.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
)
SELECT v.patient_id, v.hour_from_admission, v.heart_rate, v.respiratory_rate, v.spo2_pct,
       v.temperature_c, v.systolic_bp, v.diastolic_bp, v.oxygen_device, v.oxygen_flow,
       v.mobility_score, v.nurse_alert,
       l.wbc_count, l.lactate, l.creatinine, l.crp_level, l.hemoglobin, l.sepsis_risk_score,
       p.age, p.gender, p.comorbidity_index, p.admission_type, p.baseline_risk_score, p.los_hours,
       p.deterioration_event, p.deterioration_within_12h_from_admission, p.deterioration_hour,
       CASE WHEN p.deterioration_hour >= 0
             AND p.deterioration_hour > v.hour_from_admission
             AND p.deterioration_hour <= v.hour_from_admission + 12 THEN 1 ELSE 0 END
         AS deterioration_next_12h
FROM vitals v
JOIN labs l ON v.patient_id = l.patient_id AND v.hour_from_admission = l.hour_from_admission
LEFT JOIN p ON v.patient_id = p.patient_id
