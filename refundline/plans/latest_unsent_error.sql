WITH u AS (SELECT DISTINCT * FROM response_error WHERE mrn_sent = false),
r AS (
  SELECT *, row_number() OVER (PARTITION BY internal_claim_num
                               ORDER BY insert_ts DESC NULLS FIRST, mra_error_cd ASC NULLS LAST, claim_file_metadata_id ASC,
                                        claim_received_dt, claim_received_id) AS rn
  FROM u)
SELECT internal_claim_num, claim_received_dt, claim_received_id, claim_file_metadata_id, mra_error_cd, insert_ts
FROM r WHERE rn = 1
