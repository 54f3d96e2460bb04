WITH c AS (SELECT DISTINCT received_dt, received_id, mfr_id, drug_id, mrn_process_dt FROM claim),
r AS (SELECT claim_received_dt AS received_dt, claim_received_id AS received_id, min(mra_received_dt) AS responded FROM claim_response GROUP BY ALL),
j AS (
  SELECT CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS mfr_id,
         drug_id, received_dt, mrn_process_dt, responded, pymt_stus_dt
  FROM c LEFT JOIN r USING (received_dt, received_id) LEFT JOIN claim_pricing USING (received_dt, received_id)),
s AS (
  SELECT mfr_id, drug_id, 'notice' AS stage, received_dt AS a, mrn_process_dt AS b FROM j
  UNION ALL SELECT mfr_id, drug_id, 'response', mrn_process_dt, responded FROM j
  UNION ALL SELECT mfr_id, drug_id, 'payment', responded, pymt_stus_dt FROM j)
SELECT mfr_id, drug_id, stage, count(b) AS finished, count(*) - count(b) AS waiting,
       quantile_disc(b - a, 0.5) AS median_days, quantile_disc(b - a, 0.95) AS p95_days, max(b - a) AS max_days
FROM s WHERE a IS NOT NULL GROUP BY mfr_id, drug_id, stage
