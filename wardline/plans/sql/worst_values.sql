-- Per patient of the curated panel: worst values, oxygen hours, nurse alerts.
SELECT patient_id, CAST(count(*) AS BIGINT) AS n_hours,
       max(CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END) AS max_heart_rate,
       max(CASE WHEN isnan(respiratory_rate) THEN NULL ELSE respiratory_rate END) AS max_respiratory_rate,
       min(CASE WHEN isnan(spo2_pct) THEN NULL ELSE spo2_pct END) AS min_spo2_pct,
       max(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END) AS max_temperature_c,
       min(CASE WHEN isnan(systolic_bp) THEN NULL ELSE systolic_bp END) AS min_systolic_bp,
       max(CASE WHEN isnan(lactate) THEN NULL ELSE lactate END) AS max_lactate,
       max(CASE WHEN isnan(crp_level) THEN NULL ELSE crp_level END) AS max_crp_level,
       max(CASE WHEN isnan(sepsis_risk_score) THEN NULL ELSE sepsis_risk_score END) AS max_sepsis_risk_score,
       CAST(count(*) FILTER (WHERE lower(trim(oxygen_device)) IN ('nasal', 'mask', 'hfnc', 'niv')) AS BIGINT) AS hours_on_oxygen,
       CAST(count(*) FILTER (WHERE nurse_alert = 1) AS BIGINT) AS n_nurse_alerts
FROM panel GROUP BY patient_id
