WITH gate AS (
  SELECT DISTINCT file_name,
         coalesce(regexp_full_match(file_name, 'pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv'), false) AS accepted,
         regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 1) AS env,
         try_strptime(regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 2)
                      || regexp_extract(file_name, '^pyfb_([A-Za-z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv$', 3), '%Y%m%d%H%M%S') AS stamp_ts
  FROM payment_feedback)
SELECT file_name, accepted, CASE WHEN accepted THEN env END AS env, CASE WHEN accepted THEN stamp_ts END AS stamp_ts FROM gate
