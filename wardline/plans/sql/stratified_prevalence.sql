-- Label prevalence per (route, sex), per route and overall.
SELECT CASE grouping_id(admission_type, gender) WHEN 0 THEN 'route_sex' WHEN 1 THEN 'route' ELSE 'all' END AS level,
       admission_type, gender, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE deterioration_next_12h = 1) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE deterioration_next_12h = 1) / count(*)::DOUBLE AS positive_rate
FROM panel GROUP BY ROLLUP (admission_type, gender)
