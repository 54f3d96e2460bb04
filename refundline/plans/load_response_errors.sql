WITH r AS (
  SELECT DISTINCT internal_claim_num, claim_received_dt, claim_received_id, claim_file_metadata_id,
         unnest([mra_error_cd_1, mra_error_cd_2, mra_error_cd_3, mra_error_cd_4, mra_error_cd_5,
                 mra_error_cd_6, mra_error_cd_7, mra_error_cd_8, mra_error_cd_9, mra_error_cd_10]) AS mra_error_cd
  FROM claim_response)
SELECT r.*, false AS mrn_sent, TIMESTAMP '2026-11-16 12:00:00' AS insert_ts
FROM r ANTI JOIN response_error USING (internal_claim_num, claim_received_dt, claim_received_id, claim_file_metadata_id, mra_error_cd)
WHERE trim(mra_error_cd, ' ') <> ''
