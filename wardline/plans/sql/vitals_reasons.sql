-- Every vitals row with the ascending ids of the rules it breaks (R22 to R35).
WITH pids AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
v AS (
  SELECT *, CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS hr, CASE WHEN isnan(respiratory_rate) THEN NULL ELSE respiratory_rate END AS rr,
         CASE WHEN isnan(spo2_pct) THEN NULL ELSE spo2_pct END AS spo2, CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temp,
         CASE WHEN isnan(systolic_bp) THEN NULL ELSE systolic_bp END AS sbp, CASE WHEN isnan(diastolic_bp) THEN NULL ELSE diastolic_bp END AS dbp,
         CASE WHEN isnan(oxygen_flow) THEN NULL ELSE oxygen_flow END AS flow,
         patient_id IN (SELECT patient_id FROM pids) AS known
  FROM vitals
)
SELECT patient_id, hour_from_admission, heart_rate, respiratory_rate, spo2_pct, temperature_c,
       systolic_bp, diastolic_bp, oxygen_device, oxygen_flow, mobility_score, nurse_alert, charted_at,
       list_filter([
         CASE WHEN known IS NOT TRUE THEN 'R22' END,
         CASE WHEN hour_from_admission < 0 OR hour_from_admission > 71 THEN 'R23' END,
         CASE WHEN hr < 20 OR hr > 250 THEN 'R24' END,
         CASE WHEN rr < 4 OR rr > 80 THEN 'R25' END,
         CASE WHEN spo2 < 0 OR spo2 > 100 THEN 'R26' END,
         CASE WHEN temp < 30 OR temp > 45 THEN 'R27' END,
         CASE WHEN sbp < 40 OR sbp > 250 THEN 'R28' END,
         CASE WHEN dbp < 20 OR dbp > 200 THEN 'R29' END,
         CASE WHEN oxygen_device IS NULL OR oxygen_device NOT IN ('none', 'nasal', 'mask', 'hfnc', 'niv') THEN 'R30' END,
         CASE WHEN flow IS NULL OR flow < 0 THEN 'R31' END,
         CASE WHEN oxygen_device = 'none' AND (flow IS NULL OR flow <> 0) THEN 'R32' END,
         CASE WHEN (oxygen_device IS NULL OR oxygen_device <> 'none') AND flow <= 0 THEN 'R33' END,
         CASE WHEN mobility_score < 0 OR mobility_score > 4 THEN 'R34' END,
         CASE WHEN nurse_alert IS NULL OR nurse_alert NOT IN (0, 1) THEN 'R35' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM v
