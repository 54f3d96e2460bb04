WITH c AS (
  SELECT DISTINCT received_dt, received_id,
         CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS mfr_id,
         drug_id, claim_loctn_cd
  FROM claim WHERE claim_loctn_cd IN ('011', '012', '041', '083', '087'))
SELECT mfr_id, drug_id, claim_loctn_cd, count(*) AS claims FROM c GROUP BY ALL
