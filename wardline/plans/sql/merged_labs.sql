-- The most recently charted labs row per (patient, hour).
SELECT * FROM labs WHERE hour_from_admission IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, hour_from_admission ORDER BY charted_at DESC, wbc_count DESC, lactate DESC, creatinine DESC, crp_level DESC, hemoglobin DESC, sepsis_risk_score DESC NULLS LAST) = 1
