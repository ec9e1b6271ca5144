-- Label prevalence per hour since admission over the curated panel.
SELECT hour_from_admission, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE deterioration_next_12h = 1) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE deterioration_next_12h = 1) / count(*)::DOUBLE AS positive_rate
FROM panel GROUP BY hour_from_admission
