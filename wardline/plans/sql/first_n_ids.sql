-- The 500 smallest distinct patient ids, ranked.
SELECT patient_id, CAST(row_number() OVER (ORDER BY patient_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT patient_id FROM patients ORDER BY patient_id LIMIT 500)
