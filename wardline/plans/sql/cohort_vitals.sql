-- Vitals rows of members of the 'ed_first_24h' cohort.
SELECT * FROM vitals
WHERE patient_id IN (
  SELECT patient_id FROM cohort_members WHERE lower(trim(cohort)) = 'ed_first_24h'
)
