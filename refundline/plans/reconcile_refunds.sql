WITH c AS (SELECT DISTINCT received_dt, received_id, mfr_id, drug_id FROM claim),
r AS (SELECT claim_received_dt AS received_dt, claim_received_id AS received_id,
             arg_max(coalesce(mra_rfnd_amt, 0), (mra_received_dt, mra_received_id)) AS reported
      FROM claim_response GROUP BY ALL),
a AS (
  SELECT CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS mfr_id,
         drug_id, coalesce(sdra_amt, 0) AS owed, coalesce(reported, 0) AS reported, coalesce(paid_amt, 0) AS paid
  FROM c LEFT JOIN claim_pricing USING (received_dt, received_id) LEFT JOIN r USING (received_dt, received_id))
SELECT mfr_id, drug_id, count(*) AS claims, sum(owed) AS owed_amt, sum(reported) AS reported_amt, sum(paid) AS paid_amt,
       count(*) FILTER (WHERE reported < owed) AS under_reported_claims, count(*) FILTER (WHERE paid < reported) AS under_paid_claims
FROM a GROUP BY mfr_id, drug_id
