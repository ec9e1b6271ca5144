-- The first ten violating records per failed row rule, in (patient, hour) order.
WITH p AS (
  SELECT patient_id, age, gender, comorbidity_index, admission_type,
         CASE WHEN isnan(baseline_risk_score) THEN NULL ELSE baseline_risk_score END AS risk, los_hours,
         deterioration_event AS e, deterioration_within_12h_from_admission AS w,
         deterioration_hour AS h
  FROM patients
), v AS (
  SELECT patient_id, hour_from_admission AS t,
         CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS hr, CASE WHEN isnan(respiratory_rate) THEN NULL ELSE respiratory_rate END AS rr,
         CASE WHEN isnan(spo2_pct) THEN NULL ELSE spo2_pct END AS spo2, CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temp,
         CASE WHEN isnan(systolic_bp) THEN NULL ELSE systolic_bp END AS sbp, CASE WHEN isnan(diastolic_bp) THEN NULL ELSE diastolic_bp END AS dbp,
         oxygen_device AS dev, CASE WHEN isnan(oxygen_flow) THEN NULL ELSE oxygen_flow END AS flow,
         mobility_score AS mob, nurse_alert AS alert
  FROM vitals
), l AS (
  SELECT patient_id, hour_from_admission AS t,
         CASE WHEN isnan(wbc_count) THEN NULL ELSE wbc_count END AS wbc, CASE WHEN isnan(lactate) THEN NULL ELSE lactate END AS lac,
         CASE WHEN isnan(creatinine) THEN NULL ELSE creatinine END AS cre, CASE WHEN isnan(crp_level) THEN NULL ELSE crp_level END AS crp,
         CASE WHEN isnan(hemoglobin) THEN NULL ELSE hemoglobin END AS hb, CASE WHEN isnan(sepsis_risk_score) THEN NULL ELSE sepsis_risk_score END AS sep
  FROM labs
), pids AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
viol AS (
  SELECT 'R06' AS rule_id, patient_id, CAST(NULL AS INTEGER) AS t FROM p WHERE age < 18 OR age > 90
  UNION ALL SELECT 'R07', patient_id, NULL FROM p WHERE gender IS NULL OR gender NOT IN ('M', 'F')
  UNION ALL SELECT 'R08', patient_id, NULL FROM p WHERE comorbidity_index < 0 OR comorbidity_index > 8
  UNION ALL SELECT 'R09', patient_id, NULL FROM p WHERE admission_type IS NULL OR admission_type NOT IN ('ED', 'Elective', 'Transfer')
  UNION ALL SELECT 'R10', patient_id, NULL FROM p WHERE risk < 0 OR risk > 1
  UNION ALL SELECT 'R11', patient_id, NULL FROM p WHERE los_hours < 12 OR los_hours > 72
  UNION ALL SELECT 'R12', patient_id, NULL FROM p WHERE e IS NULL OR e NOT IN (0, 1)
  UNION ALL SELECT 'R13', patient_id, NULL FROM p WHERE w IS NULL OR w NOT IN (0, 1)
  UNION ALL SELECT 'R14', patient_id, NULL FROM p WHERE coalesce(e = 1, false) = false AND coalesce(h = -1, false) = false
  UNION ALL SELECT 'R15', patient_id, NULL FROM p WHERE e = 1 AND coalesce(h >= 0, false) = false
  UNION ALL SELECT 'R16', patient_id, NULL FROM p WHERE e = 1 AND coalesce(h < los_hours, false) = false
  UNION ALL SELECT 'R17', patient_id, NULL FROM p WHERE w = 1 AND coalesce(e = 1, false) = false
  UNION ALL SELECT 'R18', patient_id, NULL FROM p WHERE w = 1 AND coalesce(h >= 0 AND h <= 12, false) = false
  UNION ALL SELECT 'R19', patient_id, NULL FROM p WHERE e = 1 AND h >= 0 AND h <= 12 AND coalesce(w = 1, false) = false
  UNION ALL SELECT 'R22', patient_id, NULL FROM (SELECT DISTINCT patient_id FROM vitals WHERE patient_id IS NOT NULL) c
    WHERE patient_id NOT IN (SELECT patient_id FROM pids)
  UNION ALL SELECT 'R23', patient_id, t FROM v WHERE t < 0 OR t > 71
  UNION ALL SELECT 'R24', patient_id, t FROM v WHERE hr < 20 OR hr > 250
  UNION ALL SELECT 'R25', patient_id, t FROM v WHERE rr < 4 OR rr > 80
  UNION ALL SELECT 'R26', patient_id, t FROM v WHERE spo2 < 0 OR spo2 > 100
  UNION ALL SELECT 'R27', patient_id, t FROM v WHERE temp < 30 OR temp > 45
  UNION ALL SELECT 'R28', patient_id, t FROM v WHERE sbp < 40 OR sbp > 250
  UNION ALL SELECT 'R29', patient_id, t FROM v WHERE dbp < 20 OR dbp > 200
  UNION ALL SELECT 'R30', patient_id, t FROM v WHERE dev IS NULL OR dev NOT IN ('none', 'nasal', 'mask', 'hfnc', 'niv')
  UNION ALL SELECT 'R31', patient_id, t FROM v WHERE flow IS NULL OR flow < 0
  UNION ALL SELECT 'R32', patient_id, t FROM v WHERE dev = 'none' AND (flow IS NULL OR flow <> 0)
  UNION ALL SELECT 'R33', patient_id, t FROM v WHERE (dev IS NULL OR dev <> 'none') AND flow <= 0
  UNION ALL SELECT 'R34', patient_id, t FROM v WHERE mob < 0 OR mob > 4
  UNION ALL SELECT 'R35', patient_id, t FROM v WHERE alert IS NULL OR alert NOT IN (0, 1)
  UNION ALL SELECT 'R38', patient_id, NULL FROM (SELECT DISTINCT patient_id FROM labs WHERE patient_id IS NOT NULL) c
    WHERE patient_id NOT IN (SELECT patient_id FROM pids)
  UNION ALL SELECT 'R39', patient_id, t FROM l WHERE t < 0 OR t > 71
  UNION ALL SELECT 'R40', patient_id, t FROM l WHERE wbc < 0 OR wbc > 100
  UNION ALL SELECT 'R41', patient_id, t FROM l WHERE lac < 0 OR lac > 50
  UNION ALL SELECT 'R42', patient_id, t FROM l WHERE cre < 0 OR cre > 50
  UNION ALL SELECT 'R43', patient_id, t FROM l WHERE crp < 0 OR crp > 1000
  UNION ALL SELECT 'R44', patient_id, t FROM l WHERE hb < 0 OR hb > 30
  UNION ALL SELECT 'R45', patient_id, t FROM l WHERE sep < 0 OR sep > 1
)
SELECT rule_id,
       CAST(row_number() OVER (PARTITION BY rule_id ORDER BY patient_id NULLS LAST, t NULLS LAST) AS INTEGER) AS rank,
       patient_id, t AS hour_from_admission
FROM viol
QUALIFY rank <= 10
