-- Each patient's latest admission version (rows sharing patient_id and updated_at are identical).
SELECT * FROM patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
