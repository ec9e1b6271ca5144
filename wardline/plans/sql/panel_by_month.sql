-- The curated panel with the UTC admission month of each patient's latest version.
SELECT panel.*, m.admission_month
FROM panel
LEFT JOIN (
  SELECT patient_id, strftime(make_timestamp(epoch_us(admitted_at)), '%Y-%m') AS admission_month
  FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
) m ON panel.patient_id = m.patient_id
