-- Each patient's vitals row of the greatest non-null hour, then the greatest charting time.
SELECT * FROM vitals WHERE hour_from_admission IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY hour_from_admission DESC, charted_at DESC, heart_rate DESC, respiratory_rate DESC, spo2_pct DESC, temperature_c DESC, systolic_bp DESC, diastolic_bp DESC, oxygen_device DESC, oxygen_flow DESC, mobility_score DESC, nurse_alert DESC NULLS LAST) = 1
