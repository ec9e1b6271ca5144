-- The sepsis-score threshold (0.01 to 0.99) of least cost 10 * misses + false alarms.
WITH r AS (SELECT sepsis_risk_score AS s, deterioration_next_12h AS y FROM panel
           WHERE sepsis_risk_score IS NOT NULL AND NOT isnan(sepsis_risk_score)),
t AS (SELECT k / 100.0 AS threshold FROM range(1, 100) g(k)),
c AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s >= threshold AND y = 1) AS tp,
         count(*) FILTER (WHERE s >= threshold AND y = 0) AS fp,
         count(*) FILTER (WHERE s < threshold AND y = 1) AS fn
  FROM t LEFT JOIN r ON true GROUP BY t.threshold
)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(10 * fn + fp AS BIGINT) AS cost,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn
FROM c ORDER BY cost, threshold LIMIT 1
