-- The most recently charted vitals row per (patient, hour); rows without an hour dropped.
SELECT * FROM vitals WHERE hour_from_admission IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, hour_from_admission ORDER BY charted_at DESC, heart_rate DESC, respiratory_rate DESC, spo2_pct DESC, temperature_c DESC, systolic_bp DESC, diastolic_bp DESC, oxygen_device DESC, oxygen_flow DESC, mobility_score DESC, nurse_alert DESC NULLS LAST) = 1
