-- Patients per first-event hour among latest versions with an event, and each hour's share.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), e AS (SELECT deterioration_hour FROM p WHERE deterioration_event = 1 AND deterioration_hour >= 0)
SELECT deterioration_hour, CAST(count(*) AS BIGINT) AS n_patients,
       count(*) / (SELECT count(*) FROM e)::DOUBLE AS share
FROM e GROUP BY deterioration_hour
