WITH d AS (SELECT DISTINCT claim_received_dt, claim_received_id, mra_received_dt, mra_received_id FROM claim_response),
m AS (SELECT claim_received_dt, claim_received_id, max(mra_received_dt) AS max_dt, max(mra_received_id) AS max_id
      FROM claim_response GROUP BY claim_received_dt, claim_received_id)
SELECT d.claim_received_dt, d.claim_received_id, d.mra_received_dt, d.mra_received_id
FROM d JOIN m USING (claim_received_dt, claim_received_id)
WHERE d.mra_received_dt = m.max_dt AND d.mra_received_id = m.max_id
