-- Per deteriorating patient: first hour before the event with sepsis score >= 0.5, and the lead.
SELECT patient_id, deterioration_hour,
       min(hour_from_admission) FILTER (WHERE sepsis_risk_score >= 0.5 AND NOT isnan(sepsis_risk_score)
                                          AND hour_from_admission < deterioration_hour) AS first_alert_hour,
       deterioration_hour - min(hour_from_admission) FILTER (WHERE sepsis_risk_score >= 0.5 AND NOT isnan(sepsis_risk_score)
                                          AND hour_from_admission < deterioration_hour) AS lead_hours
FROM panel WHERE deterioration_event = 1 AND deterioration_hour >= 0
GROUP BY patient_id, deterioration_hour
