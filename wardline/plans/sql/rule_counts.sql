-- Violation count of each evaluable dataset rule over the raw tables (NaN read as missing).
WITH p AS (
  SELECT patient_id, age, gender, comorbidity_index, admission_type,
         CASE WHEN isnan(baseline_risk_score) THEN NULL ELSE baseline_risk_score END AS risk, los_hours,
         deterioration_event AS e, deterioration_within_12h_from_admission AS w,
         deterioration_hour AS h, updated_at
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
), latest AS (
  SELECT patient_id, los_hours FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), pids AS (
  SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL
), vprof AS (
  SELECT patient_id, count(*) AS n, min(hour_from_admission) AS first_h, max(hour_from_admission) AS last_h
  FROM vitals WHERE patient_id IS NOT NULL GROUP BY patient_id
), lprof AS (
  SELECT patient_id, count(*) AS n, min(hour_from_admission) AS first_h, max(hour_from_admission) AS last_h
  FROM labs WHERE patient_id IS NOT NULL GROUP BY patient_id
), counts AS (
  SELECT 'R04' AS rule_id, (SELECT count(*) FROM (VALUES ('patient_id'), ('age'), ('gender'),
      ('comorbidity_index'), ('admission_type'), ('baseline_risk_score'), ('los_hours'),
      ('deterioration_event'), ('deterioration_within_12h_from_admission'), ('deterioration_hour')) req(c)
    WHERE c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'patients')) AS n
  UNION ALL SELECT 'R05', (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM patients))
  UNION ALL SELECT 'R06', count(*) FILTER (WHERE age < 18 OR age > 90) FROM p
  UNION ALL SELECT 'R07', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) FROM p
  UNION ALL SELECT 'R08', count(*) FILTER (WHERE comorbidity_index < 0 OR comorbidity_index > 8) FROM p
  UNION ALL SELECT 'R09', count(*) FILTER (WHERE admission_type IS NULL OR admission_type NOT IN ('ED', 'Elective', 'Transfer')) FROM p
  UNION ALL SELECT 'R10', count(*) FILTER (WHERE risk < 0 OR risk > 1) FROM p
  UNION ALL SELECT 'R11', count(*) FILTER (WHERE los_hours < 12 OR los_hours > 72) FROM p
  UNION ALL SELECT 'R12', count(*) FILTER (WHERE e IS NULL OR e NOT IN (0, 1)) FROM p
  UNION ALL SELECT 'R13', count(*) FILTER (WHERE w IS NULL OR w NOT IN (0, 1)) FROM p
  UNION ALL SELECT 'R14', count(*) FILTER (WHERE coalesce(e = 1, false) = false AND coalesce(h = -1, false) = false) FROM p
  UNION ALL SELECT 'R15', count(*) FILTER (WHERE e = 1 AND coalesce(h >= 0, false) = false) FROM p
  UNION ALL SELECT 'R16', count(*) FILTER (WHERE e = 1 AND coalesce(h < los_hours, false) = false) FROM p
  UNION ALL SELECT 'R17', count(*) FILTER (WHERE w = 1 AND coalesce(e = 1, false) = false) FROM p
  UNION ALL SELECT 'R18', count(*) FILTER (WHERE w = 1 AND coalesce(h >= 0 AND h <= 12, false) = false) FROM p
  UNION ALL SELECT 'R19', count(*) FILTER (WHERE e = 1 AND h >= 0 AND h <= 12 AND coalesce(w = 1, false) = false) FROM p
  UNION ALL SELECT 'R20', (SELECT count(*) FROM (VALUES ('patient_id'), ('hour_from_admission'), ('heart_rate'),
      ('respiratory_rate'), ('spo2_pct'), ('temperature_c'), ('systolic_bp'), ('diastolic_bp'),
      ('oxygen_device'), ('oxygen_flow'), ('mobility_score'), ('nurse_alert')) req(c)
    WHERE c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'vitals'))
  UNION ALL SELECT 'R21', (SELECT count(*) FROM vitals) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, hour_from_admission FROM vitals))
  UNION ALL SELECT 'R22', count(*) FROM (SELECT DISTINCT patient_id FROM vitals WHERE patient_id IS NOT NULL) c
    WHERE patient_id NOT IN (SELECT patient_id FROM pids)
  UNION ALL SELECT 'R23', count(*) FILTER (WHERE t < 0 OR t > 71) FROM v
  UNION ALL SELECT 'R24', count(*) FILTER (WHERE hr < 20 OR hr > 250) FROM v
  UNION ALL SELECT 'R25', count(*) FILTER (WHERE rr < 4 OR rr > 80) FROM v
  UNION ALL SELECT 'R26', count(*) FILTER (WHERE spo2 < 0 OR spo2 > 100) FROM v
  UNION ALL SELECT 'R27', count(*) FILTER (WHERE temp < 30 OR temp > 45) FROM v
  UNION ALL SELECT 'R28', count(*) FILTER (WHERE sbp < 40 OR sbp > 250) FROM v
  UNION ALL SELECT 'R29', count(*) FILTER (WHERE dbp < 20 OR dbp > 200) FROM v
  UNION ALL SELECT 'R30', count(*) FILTER (WHERE dev IS NULL OR dev NOT IN ('none', 'nasal', 'mask', 'hfnc', 'niv')) FROM v
  UNION ALL SELECT 'R31', count(*) FILTER (WHERE flow IS NULL OR flow < 0) FROM v
  UNION ALL SELECT 'R32', count(*) FILTER (WHERE dev = 'none' AND (flow IS NULL OR flow <> 0)) FROM v
  UNION ALL SELECT 'R33', count(*) FILTER (WHERE (dev IS NULL OR dev <> 'none') AND flow <= 0) FROM v
  UNION ALL SELECT 'R34', count(*) FILTER (WHERE mob < 0 OR mob > 4) FROM v
  UNION ALL SELECT 'R35', count(*) FILTER (WHERE alert IS NULL OR alert NOT IN (0, 1)) FROM v
  UNION ALL SELECT 'R36', (SELECT count(*) FROM (VALUES ('patient_id'), ('hour_from_admission'), ('wbc_count'),
      ('lactate'), ('creatinine'), ('crp_level'), ('hemoglobin'), ('sepsis_risk_score')) req(c)
    WHERE c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'labs'))
  UNION ALL SELECT 'R37', (SELECT count(*) FROM labs) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, hour_from_admission FROM labs))
  UNION ALL SELECT 'R38', count(*) FROM (SELECT DISTINCT patient_id FROM labs WHERE patient_id IS NOT NULL) c
    WHERE patient_id NOT IN (SELECT patient_id FROM pids)
  UNION ALL SELECT 'R39', count(*) FILTER (WHERE t < 0 OR t > 71) FROM l
  UNION ALL SELECT 'R40', count(*) FILTER (WHERE wbc < 0 OR wbc > 100) FROM l
  UNION ALL SELECT 'R41', count(*) FILTER (WHERE lac < 0 OR lac > 50) FROM l
  UNION ALL SELECT 'R42', count(*) FILTER (WHERE cre < 0 OR cre > 50) FROM l
  UNION ALL SELECT 'R43', count(*) FILTER (WHERE crp < 0 OR crp > 1000) FROM l
  UNION ALL SELECT 'R44', count(*) FILTER (WHERE hb < 0 OR hb > 30) FROM l
  UNION ALL SELECT 'R45', count(*) FILTER (WHERE sep < 0 OR sep > 1) FROM l
  UNION ALL SELECT 'R46',
    (SELECT count(*) FROM vitals a WHERE NOT EXISTS (SELECT 1 FROM labs b
       WHERE b.patient_id IS NOT DISTINCT FROM a.patient_id
         AND b.hour_from_admission IS NOT DISTINCT FROM a.hour_from_admission))
    + (SELECT count(*) FROM labs a WHERE NOT EXISTS (SELECT 1 FROM vitals b
       WHERE b.patient_id IS NOT DISTINCT FROM a.patient_id
         AND b.hour_from_admission IS NOT DISTINCT FROM a.hour_from_admission))
  UNION ALL SELECT 'R47',
    (SELECT count(*) FROM vprof WHERE patient_id NOT IN (SELECT patient_id FROM pids))
    + (SELECT count(*) FROM pids WHERE patient_id NOT IN (SELECT patient_id FROM vprof))
  UNION ALL SELECT 'R48',
    (SELECT count(*) FROM lprof WHERE patient_id NOT IN (SELECT patient_id FROM pids))
    + (SELECT count(*) FROM pids WHERE patient_id NOT IN (SELECT patient_id FROM lprof))
  UNION ALL SELECT 'R49', count(*) FILTER (WHERE s.n IS DISTINCT FROM x.los_hours) FROM vprof s JOIN latest x USING (patient_id)
  UNION ALL SELECT 'R50', count(*) FILTER (WHERE s.n IS DISTINCT FROM x.los_hours) FROM lprof s JOIN latest x USING (patient_id)
  UNION ALL SELECT 'R51', count(*) FILTER (WHERE s.first_h IS DISTINCT FROM 0) FROM vprof s JOIN latest x USING (patient_id)
  UNION ALL SELECT 'R52', count(*) FILTER (WHERE s.last_h IS DISTINCT FROM x.los_hours - 1) FROM vprof s JOIN latest x USING (patient_id)
  UNION ALL SELECT 'R53', count(*) FILTER (WHERE s.first_h IS DISTINCT FROM 0) FROM lprof s JOIN latest x USING (patient_id)
  UNION ALL SELECT 'R54', count(*) FILTER (WHERE s.last_h IS DISTINCT FROM x.los_hours - 1) FROM lprof s JOIN latest x USING (patient_id)
)
SELECT rule_id, CAST(n AS BIGINT) AS n_violations FROM counts
