-- Rows of vitals and labs whose (patient, hour) never occurs in the other table; null equals null.
WITH vo AS (
  SELECT count(*) AS n FROM vitals a WHERE NOT EXISTS (SELECT 1 FROM labs b
    WHERE b.patient_id IS NOT DISTINCT FROM a.patient_id
      AND b.hour_from_admission IS NOT DISTINCT FROM a.hour_from_admission)
), lo AS (
  SELECT count(*) AS n FROM labs a WHERE NOT EXISTS (SELECT 1 FROM vitals b
    WHERE b.patient_id IS NOT DISTINCT FROM a.patient_id
      AND b.hour_from_admission IS NOT DISTINCT FROM a.hour_from_admission)
)
SELECT 'R46' AS rule_id, 'vitals,labs' AS table_name, CAST(vo.n + lo.n AS BIGINT) AS n_violations,
       CAST(vo.n AS BIGINT) AS vitals_only, CAST(lo.n AS BIGINT) AS labs_only
FROM vo, lo
