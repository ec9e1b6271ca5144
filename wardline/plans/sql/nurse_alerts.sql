-- Recorded nurse alerts against the look-ahead label.
WITH c AS (
  SELECT count(*) FILTER (WHERE nurse_alert = 1 AND deterioration_next_12h = 1) AS tp,
         count(*) FILTER (WHERE nurse_alert = 1 AND deterioration_next_12h = 0) AS fp,
         count(*) FILTER (WHERE nurse_alert = 0 AND deterioration_next_12h = 1) AS fn,
         count(*) FILTER (WHERE nurse_alert = 0 AND deterioration_next_12h = 0) AS tn
  FROM panel WHERE nurse_alert IN (0, 1)
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall
FROM c
