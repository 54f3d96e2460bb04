WITH c AS (
  SELECT DISTINCT received_dt, received_id, internal_claim_num, srvc_npi_num, mrn_process_dt, drug_id,
         CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS m
  FROM claim WHERE claim_loctn_cd = '012')
SELECT received_dt, received_id,
       last_value(mrn_process_dt IGNORE NULLS) OVER (
         PARTITION BY m, drug_id
         ORDER BY CAST(srvc_npi_num AS VARCHAR) ASC NULLS LAST, internal_claim_num, received_dt
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS process_dt
FROM c
