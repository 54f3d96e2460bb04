WITH RECURSIVE rows AS (
  SELECT received_dt, received_id, payee_id, disb_amt,
         CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS mfr_id
  FROM (SELECT DISTINCT received_dt, received_id, mfr_id, payee_id FROM claim) JOIN claim_pricing USING (received_dt, received_id)
  WHERE payee_id IS NOT NULL AND disb_amt IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY mfr_id, payee_id ORDER BY received_dt, received_id) AS k FROM rows),
s AS (
  SELECT *, CAST(0 AS DECIMAL(38,2)) AS credit_applied, CAST(greatest(disb_amt, 0) AS DECIMAL(38,2)) AS monies_paid,
         CAST(greatest(-disb_amt, 0) AS DECIMAL(38,2)) AS credit_bal FROM n WHERE k = 1
  UNION ALL
  SELECT n.*, greatest(least(credit_bal, n.disb_amt), 0), greatest(n.disb_amt - credit_bal, 0), greatest(credit_bal - n.disb_amt, 0)
  FROM s JOIN n ON n.k = s.k + 1 AND n.payee_id = s.payee_id AND n.mfr_id IS NOT DISTINCT FROM s.mfr_id)
SELECT received_dt, received_id, mfr_id, payee_id, disb_amt, credit_applied, monies_paid, credit_bal FROM s
