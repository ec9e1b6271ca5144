-- Monthly folds of 2026: test rows in month m, train rows before the month start minus 12 hours.
WITH p AS (
  SELECT patient_id, admitted_at FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT x.patient_id, x.deterioration_next_12h AS y,
         make_timestamp(epoch_us(p.admitted_at) + CAST(x.hour_from_admission AS BIGINT) * 3600000000) AS ts
  FROM panel x LEFT JOIN p ON x.patient_id = p.patient_id
  WHERE p.admitted_at IS NOT NULL
), f AS (SELECT CAST(m AS INTEGER) AS fold, make_timestamp(2026, CAST(m AS INTEGER), 1, 0, 0, 0) AS start,
                CASE WHEN m < 12 THEN make_timestamp(2026, CAST(m + 1 AS INTEGER), 1, 0, 0, 0)
                     ELSE make_timestamp(2027, 1, 1, 0, 0, 0) END AS stop
         FROM range(2, 13) g(m)),
roles(role) AS (VALUES ('train'), ('test'))
SELECT f.fold, roles.role,
       CAST(count(r.ts) AS BIGINT) AS n_rows,
       CAST(count(r.ts) FILTER (WHERE r.y = 1) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT r.patient_id) AS BIGINT) AS n_patients
FROM f CROSS JOIN roles
LEFT JOIN r ON (roles.role = 'test' AND r.ts >= f.start AND r.ts < f.stop)
            OR (roles.role = 'train' AND r.ts < f.start - INTERVAL 12 HOUR)
GROUP BY f.fold, roles.role
