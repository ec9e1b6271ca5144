-- Trailing six-hour mean, slope and one-hour change per patient-hour of the curated panel.
WITH x AS (
  SELECT patient_id, hour_from_admission,
         CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS hr, CASE WHEN isnan(respiratory_rate) THEN NULL ELSE respiratory_rate END AS rr,
         CASE WHEN isnan(spo2_pct) THEN NULL ELSE spo2_pct END AS spo2, CASE WHEN isnan(lactate) THEN NULL ELSE lactate END AS lac,
         CAST(hour_from_admission AS DOUBLE) AS t
  FROM panel
), w AS (
  SELECT patient_id, hour_from_admission, hr, rr, spo2, lac,
    avg(hr) OVER six AS hr_m, regr_slope(hr, t) OVER six AS hr_s, regr_count(hr, t) OVER six AS hr_n,
    avg(rr) OVER six AS rr_m, regr_slope(rr, t) OVER six AS rr_s, regr_count(rr, t) OVER six AS rr_n,
    avg(spo2) OVER six AS sp_m, regr_slope(spo2, t) OVER six AS sp_s, regr_count(spo2, t) OVER six AS sp_n,
    avg(lac) OVER six AS la_m, regr_slope(lac, t) OVER six AS la_s, regr_count(lac, t) OVER six AS la_n,
    max(hr) OVER prev AS hr_p, max(rr) OVER prev AS rr_p, max(spo2) OVER prev AS sp_p, max(lac) OVER prev AS la_p
  FROM x
  WINDOW six AS (PARTITION BY patient_id ORDER BY hour_from_admission RANGE BETWEEN 5 PRECEDING AND CURRENT ROW),
         prev AS (PARTITION BY patient_id ORDER BY hour_from_admission RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
)
SELECT patient_id, hour_from_admission,
       hr_m AS heart_rate_mean_6h, CASE WHEN hr_n >= 2 THEN hr_s END AS heart_rate_slope_6h, hr - hr_p AS heart_rate_delta_1h,
       rr_m AS respiratory_rate_mean_6h, CASE WHEN rr_n >= 2 THEN rr_s END AS respiratory_rate_slope_6h, rr - rr_p AS respiratory_rate_delta_1h,
       sp_m AS spo2_pct_mean_6h, CASE WHEN sp_n >= 2 THEN sp_s END AS spo2_pct_slope_6h, spo2 - sp_p AS spo2_pct_delta_1h,
       la_m AS lactate_mean_6h, CASE WHEN la_n >= 2 THEN la_s END AS lactate_slope_6h, lac - la_p AS lactate_delta_1h
FROM w
