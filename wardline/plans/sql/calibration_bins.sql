-- Ten sepsis-score bins: rows, mean score, observed positive rate.
SELECT CAST(least(floor(sepsis_risk_score * 10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n_rows,
       avg(sepsis_risk_score) AS mean_score, avg(deterioration_next_12h) AS positive_rate
FROM panel
WHERE sepsis_risk_score IS NOT NULL AND NOT isnan(sepsis_risk_score) AND sepsis_risk_score BETWEEN 0 AND 1
GROUP BY 1
