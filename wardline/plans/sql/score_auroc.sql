-- Exact ROC AUC of each score against the label (ties count one half), via average ranks.
WITH s AS (
  SELECT 'sepsis_risk_score' AS score_name, sepsis_risk_score AS s, deterioration_next_12h AS y FROM panel
  UNION ALL SELECT 'baseline_risk_score', baseline_risk_score, deterioration_next_12h FROM panel
  UNION ALL SELECT 'heart_rate', heart_rate, deterioration_next_12h FROM panel
  UNION ALL SELECT 'respiratory_rate', respiratory_rate, deterioration_next_12h FROM panel
  UNION ALL SELECT 'lactate', lactate, deterioration_next_12h FROM panel
), r AS (
  SELECT score_name, y,
         rank() OVER (PARTITION BY score_name ORDER BY s) + (count(*) OVER (PARTITION BY score_name, s) - 1) / 2.0 AS rk
  FROM s WHERE s IS NOT NULL AND NOT isnan(s)
), a AS (
  SELECT score_name, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n,
         sum(rk) FILTER (WHERE y = 1) AS rsum
  FROM r GROUP BY score_name
), names(score_name) AS (VALUES ('sepsis_risk_score'), ('baseline_risk_score'), ('heart_rate'), ('respiratory_rate'), ('lactate'))
SELECT names.score_name, CAST(coalesce(p, 0) AS BIGINT) AS n_positive, CAST(coalesce(n, 0) AS BIGINT) AS n_negative,
       CASE WHEN p > 0 AND n > 0 THEN (rsum - p * (p + 1) / 2.0) / (p::DOUBLE * n) END AS auroc
FROM names LEFT JOIN a USING (score_name)
