-- Alerts by threshold and silent period: the first hour at or above the threshold alerts,
-- then each later one that is at least the silent period after the last alert.
WITH scored AS (
  SELECT * FROM panel WHERE sepsis_risk_score IS NOT NULL AND NOT isnan(sepsis_risk_score)
),
policies AS (
  SELECT k::DOUBLE / 100 AS threshold, s::INTEGER AS silence_hours
  FROM range(5, 96, 5) a(k), (VALUES (1), (4), (8), (12)) b(s)
),
above AS (
  SELECT threshold, silence_hours, patient_id, list([hour_from_admission] ORDER BY hour_from_admission) AS hours
  FROM policies JOIN scored ON sepsis_risk_score >= threshold
  GROUP BY ALL
),
fired AS (
  SELECT threshold, silence_hours, patient_id,
         unnest(list_reduce(hours, lambda a, b: CASE WHEN b[1] - a[-1] >= silence_hours THEN a || b ELSE a END)) AS hour_from_admission
  FROM above
),
by_patient AS (
  SELECT threshold, silence_hours, patient_id, count(*) AS alerts,
         count(*) FILTER (deterioration_next_12h = 1) AS hits,
         any_value(deterioration_hour) - min(hour_from_admission) FILTER (deterioration_next_12h = 1) AS lead
  FROM fired JOIN scored USING (patient_id, hour_from_admission)
  GROUP BY ALL
),
totals AS (
  SELECT count(*) AS n_rows, count(DISTINCT patient_id) FILTER (deterioration_next_12h = 1) AS n_events FROM scored
)
SELECT threshold, silence_hours,
       coalesce(sum(alerts), 0)::BIGINT AS n_alerts,
       coalesce(sum(hits), 0)::BIGINT AS n_true_alerts,
       any_value(n_events) AS n_events,
       count(*) FILTER (hits > 0) AS n_warned,
       avg(lead)::DOUBLE AS mean_lead_hours,
       coalesce(sum(alerts), 0) * 24 / nullif(any_value(n_rows), 0)::DOUBLE AS alerts_per_patient_day
FROM policies LEFT JOIN by_patient USING (threshold, silence_hours) CROSS JOIN totals
GROUP BY ALL
