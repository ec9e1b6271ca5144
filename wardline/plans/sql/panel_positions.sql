-- Positions of the hourly panel's rows in (patient, hour) order, missing keys last.
SELECT CAST(row_number() OVER (ORDER BY v.patient_id NULLS LAST, v.hour_from_admission NULLS LAST) AS BIGINT)
         AS position,
       v.patient_id, v.hour_from_admission
FROM vitals v
JOIN labs l ON v.patient_id = l.patient_id AND v.hour_from_admission = l.hour_from_admission
