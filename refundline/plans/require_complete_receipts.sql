WITH c AS (SELECT DISTINCT ON (received_dt, received_id) *, CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS m FROM claim),
p AS (SELECT DISTINCT ON (received_dt, received_id) * FROM claim_pricing),
mf AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id, min(mfr_name) AS mfr_name FROM drug_product GROUP BY mfr_id),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_received_dt, claim_received_id
                                                  ORDER BY mra_received_dt DESC, mra_received_id DESC) AS rn
                      FROM claim_response) WHERE rn = 1),
cand AS (
  SELECT c.*, c.claim_loctn_cd AS loc, list_filter([CASE WHEN c.mrn_process_dt IS NULL THEN 'mrn_process_dt' END, CASE WHEN c.internal_claim_num IS NULL THEN 'internal_claim_num' END, CASE WHEN c.medicare_src_of_coverage IS NULL THEN 'medicare_src_of_coverage' END, CASE WHEN c.srvc_dt IS NULL THEN 'srvc_dt' END, CASE WHEN c.rx_srvc_ref_num IS NULL THEN 'rx_srvc_ref_num' END, CASE WHEN c.fill_num IS NULL THEN 'fill_num' END, CASE WHEN c.srvc_npi_num IS NULL THEN 'srvc_npi_num' END, CASE WHEN c.prescriber_id IS NULL THEN 'prescriber_id' END, CASE WHEN c.ndc_cd IS NULL THEN 'ndc_cd' END, CASE WHEN c.drug_id IS NULL THEN 'drug_id' END, CASE WHEN c.quantity_dispensed IS NULL THEN 'quantity_dispensed' END, CASE WHEN c.days_supply IS NULL THEN 'days_supply' END, CASE WHEN c.orig_submitting_contract_num IS NULL THEN 'orig_submitting_contract_num' END, CASE WHEN p.mfp_amt IS NULL THEN 'mfp_amt' END, CASE WHEN lr.mra_pm_yn IS NULL THEN 'mra_pm_yn' END, CASE WHEN lr.mra_rfnd_calc_mthd_cd IS NULL THEN 'mra_rfnd_calc_mthd_cd' END, CASE WHEN lr.mra_rfnd_amt IS NULL THEN 'mra_rfnd_amt' END, CASE WHEN lr.mra_received_dt IS NULL THEN 'mra_received_dt' END, CASE WHEN c.claim_loctn_cd = '083' AND p.sort_key IS NULL THEN 'sort_key' END], lambda x: x IS NOT NULL) AS missing, p.* EXCLUDE (received_dt, received_id, internal_claim_num, insert_user_id, insert_ts),
         lr.* EXCLUDE (claim_received_dt, claim_received_id, internal_claim_num, insert_user_id, insert_ts, claim_file_metadata_id, rn)
  FROM c JOIN mf ON mf.mfr_id = c.m
  JOIN p ON p.received_dt = c.received_dt AND p.received_id = c.received_id
  JOIN lr ON lr.claim_received_dt = c.received_dt AND lr.claim_received_id = c.received_id
  WHERE c.claim_loctn_cd IN ('083', '087') AND c.payee_id IS NOT NULL)
SELECT received_dt, received_id, claim_loctn_cd, len(missing) = 0 AS complete, missing FROM cand
