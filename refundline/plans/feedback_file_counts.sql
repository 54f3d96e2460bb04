WITH gate AS (
  SELECT DISTINCT file_name,
         coalesce(regexp_full_match(file_name, 'pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv'), false) AS accepted,
         regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 1) AS env,
         try_strptime(regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 2)
                      || regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 3), '%Y%m%d%H%M%S') AS stamp_ts
  FROM payment_feedback),
fb AS (
  SELECT f.*, g.accepted, g.stamp_ts,
         coalesce(f.payee_id IN (SELECT payee_id FROM bank_detail WHERE payee_id IS NOT NULL), false) AS known,
         CASE WHEN regexp_full_match(hold_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(hold_date, '%m/%d/%Y') AS DATE) END AS hold_dt,
         CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(release_date, '%m/%d/%Y') AS DATE) END AS release_dt
  FROM payment_feedback f JOIN gate g USING (file_name)),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payee_id ORDER BY stamp_ts DESC NULLS LAST, file_name DESC, line_num DESC) AS rn
                 FROM fb WHERE accepted AND known) WHERE rn = 1)
SELECT file_name, bool_and(accepted) AS accepted, count(*) AS rows,
       count(*) FILTER (WHERE accepted AND known) AS loaded, count(*) FILTER (WHERE accepted AND NOT known) AS quarantined
FROM fb GROUP BY file_name
