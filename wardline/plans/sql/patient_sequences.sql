-- One row per stay with a list element for every hour; hours without a row are null.
WITH stays AS (
  SELECT DISTINCT patient_id, los_hours, deterioration_hour, age, gender, comorbidity_index, admission_type
  FROM panel WHERE hour_from_admission BETWEEN 0 AND los_hours - 1
),
hours AS (SELECT *, unnest(range(los_hours))::INTEGER AS h FROM stays)
SELECT s.patient_id, s.los_hours AS n_hours, s.age, s.gender, s.comorbidity_index, s.admission_type,
       list(CASE WHEN NOT isnan(p.heart_rate) THEN heart_rate END ORDER BY h) AS heart_rate,
       list(CASE WHEN NOT isnan(p.respiratory_rate) THEN respiratory_rate END ORDER BY h) AS respiratory_rate,
       list(CASE WHEN NOT isnan(p.spo2_pct) THEN spo2_pct END ORDER BY h) AS spo2_pct,
       list(CASE WHEN NOT isnan(p.temperature_c) THEN temperature_c END ORDER BY h) AS temperature_c,
       list(CASE WHEN NOT isnan(p.systolic_bp) THEN systolic_bp END ORDER BY h) AS systolic_bp,
       list(CASE WHEN NOT isnan(p.diastolic_bp) THEN diastolic_bp END ORDER BY h) AS diastolic_bp,
       list(oxygen_device ORDER BY h) AS oxygen_device,
       list(CASE WHEN NOT isnan(p.oxygen_flow) THEN oxygen_flow END ORDER BY h) AS oxygen_flow,
       list(mobility_score ORDER BY h) AS mobility_score,
       list(nurse_alert ORDER BY h) AS nurse_alert,
       list(CASE WHEN NOT isnan(p.wbc_count) THEN wbc_count END ORDER BY h) AS wbc_count,
       list(CASE WHEN NOT isnan(p.lactate) THEN lactate END ORDER BY h) AS lactate,
       list(CASE WHEN NOT isnan(p.creatinine) THEN creatinine END ORDER BY h) AS creatinine,
       list(CASE WHEN NOT isnan(p.crp_level) THEN crp_level END ORDER BY h) AS crp_level,
       list(CASE WHEN NOT isnan(p.hemoglobin) THEN hemoglobin END ORDER BY h) AS hemoglobin,
       list(CASE WHEN NOT isnan(p.sepsis_risk_score) THEN sepsis_risk_score END ORDER BY h) AS sepsis_risk_score,
       list(CASE WHEN s.deterioration_hour >= 0 AND h < s.deterioration_hour AND s.deterioration_hour <= h + 12
                 THEN 1 ELSE 0 END ORDER BY h) AS deterioration_next_12h
FROM hours s LEFT JOIN panel p ON p.patient_id = s.patient_id AND p.hour_from_admission = h
GROUP BY s.patient_id, s.los_hours, s.age, s.gender, s.comorbidity_index, s.admission_type
