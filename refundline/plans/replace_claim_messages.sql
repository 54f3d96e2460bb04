WITH c AS (SELECT DISTINCT ON (received_dt, received_id) *, CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS m FROM claim),
p AS (SELECT DISTINCT ON (received_dt, received_id) * FROM claim_pricing),
mf AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id, min(mfr_name) AS mfr_name FROM drug_product GROUP BY mfr_id),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_received_dt, claim_received_id
                                                  ORDER BY mra_received_dt DESC, mra_received_id DESC) AS rn
                      FROM claim_response) WHERE rn = 1),
gate AS (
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
                 FROM fb WHERE accepted AND known) WHERE rn = 1),
holds AS (SELECT payee_id, CASE WHEN release_dt <= DATE '2026-11-16' THEN 'released' WHEN release_dt > DATE '2026-11-16' THEN 'held' WHEN hold_dt IS NOT NULL THEN 'held' ELSE 'clear' END AS status FROM cur),
refs AS (SELECT mfr_id, drug_id, min(mfr_ref_id) AS mfr_ref_id FROM drug_product GROUP BY mfr_id, drug_id),
cand AS (
  SELECT DATE '2026-11-16' AS TransactionDate, c.payee_id AS PayeeId, c.internal_claim_num AS TransactionId,
         r.mfr_ref_id AS ManufacturerId, c.drug_id AS DrugId, c.de_id AS DispenserId,
         CAST(p.disb_amt AS DECIMAL(14,2)) AS DisbursementAmount, p.pymt_category_cd AS PaymentCategory,
         c.received_dt AS RECEIVED_DT, c.received_id AS RECEIVED_ID, coalesce(h.status, 'clear') AS hold_status
  FROM c JOIN mf ON mf.mfr_id = c.m
  JOIN p ON p.received_dt = c.received_dt AND p.received_id = c.received_id
  LEFT JOIN refs r ON r.mfr_id = c.m AND r.drug_id = c.drug_id
  LEFT JOIN holds h ON h.payee_id = c.payee_id
  WHERE c.claim_loctn_cd = '041' AND c.payee_id IS NOT NULL),
run AS (
  SELECT *, CASE WHEN hold_status IN ('clear', 'released') THEN '201' ELSE '155' END AS next_msg_cd,
         hold_status IN ('clear', 'released') AND TransactionDate IS NOT NULL AND PayeeId IS NOT NULL AND TransactionId IS NOT NULL
           AND ManufacturerId IS NOT NULL AND DrugId IS NOT NULL AND DispenserId IS NOT NULL AND DisbursementAmount IS NOT NULL
           AND PaymentCategory IS NOT NULL AS exported
  FROM cand)
SELECT RECEIVED_DT AS received_dt, RECEIVED_ID AS received_id, TransactionId AS internal_claim_num, next_msg_cd AS claim_msg_cd,
       CAST(-1 AS BIGINT) AS insert_user_id, TIMESTAMP '2026-11-16 12:00:00' AS insert_ts
FROM run
