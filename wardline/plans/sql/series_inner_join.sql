-- Vitals and labs aligned on (patient, hour).
SELECT v.patient_id, v.hour_from_admission, v.heart_rate, v.respiratory_rate, v.spo2_pct,
       v.temperature_c, v.systolic_bp, v.diastolic_bp, v.oxygen_device, v.oxygen_flow,
       v.mobility_score, v.nurse_alert,
       l.wbc_count, l.lactate, l.creatinine, l.crp_level, l.hemoglobin, l.sepsis_risk_score
FROM vitals v
JOIN labs l ON v.patient_id = l.patient_id AND v.hour_from_admission = l.hour_from_admission
