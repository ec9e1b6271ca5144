-- Confusion counts, precision, recall and alert burden at sepsis-score thresholds 0.05 to 0.95.
WITH r AS (SELECT sepsis_risk_score AS s, deterioration_next_12h AS y FROM panel
           WHERE sepsis_risk_score IS NOT NULL AND NOT isnan(sepsis_risk_score)),
t AS (SELECT k / 100.0 AS threshold FROM range(5, 100, 5) g(k)),
c AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s >= threshold AND y = 1) AS tp,
         count(*) FILTER (WHERE s >= threshold AND y = 0) AS fp,
         count(*) FILTER (WHERE s < threshold AND y = 1) AS fn,
         count(*) FILTER (WHERE s < threshold AND y = 0) AS tn,
         count(r.s) AS n
  FROM t LEFT JOIN r ON true GROUP BY t.threshold
)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN n > 0 THEN (tp + fp) * 24.0 / n END AS alerts_per_patient_day
FROM c
