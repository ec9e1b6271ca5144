-- Look-ahead labels for 6, 12 and 24 hours per patient-hour of the curated panel.
SELECT patient_id, hour_from_admission,
  CASE WHEN deterioration_hour >= 0 AND deterioration_hour > hour_from_admission
        AND deterioration_hour <= hour_from_admission + 6 THEN 1 ELSE 0 END AS label_6,
  CASE WHEN deterioration_hour >= 0 AND deterioration_hour > hour_from_admission
        AND deterioration_hour <= hour_from_admission + 12 THEN 1 ELSE 0 END AS label_12,
  CASE WHEN deterioration_hour >= 0 AND deterioration_hour > hour_from_admission
        AND deterioration_hour <= hour_from_admission + 24 THEN 1 ELSE 0 END AS label_24
FROM panel
