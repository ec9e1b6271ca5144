-- Per UTC event date: rows, rows charted over 2 hours late, rows a 24-hour watermark would drop.
WITH p AS (
  SELECT patient_id, admitted_at FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT epoch_us(v.charted_at) AS c, epoch_us(p.admitted_at) + CAST(v.hour_from_admission AS BIGINT) * 3600000000 AS ev
  FROM vitals v LEFT JOIN p ON v.patient_id = p.patient_id
), ticks AS (
  SELECT c, max(ev) AS m FROM r GROUP BY c
), marks AS (
  SELECT c, max(m) OVER (ORDER BY c ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM ticks
)
SELECT CAST(make_timestamp(ev) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.c - ev > 2 * 3600000000) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE ev < mark - 24 * 3600000000) AS BIGINT) AS n_dropped
FROM r JOIN marks USING (c)
GROUP BY 1
