WITH d AS (SELECT DISTINCT * FROM claim_response),
r AS (
  SELECT *, row_number() OVER (PARTITION BY claim_received_dt, claim_received_id
                               ORDER BY mra_received_dt DESC, mra_received_id DESC) AS rn,
         count(*) OVER (PARTITION BY claim_received_dt, claim_received_id) AS n_responses
  FROM d)
SELECT claim_received_dt, claim_received_id, mra_received_dt, mra_received_id, mra_stus_cd, mra_rfnd_amt, n_responses
FROM r WHERE rn = 1
