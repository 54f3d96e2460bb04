SELECT DISTINCT mra_received_dt, mra_received_id, claim_received_dt, claim_received_id, internal_claim_num
FROM claim_response r
WHERE NOT EXISTS (SELECT 1 FROM claim c WHERE c.received_dt = r.claim_received_dt AND c.received_id = r.claim_received_id)
