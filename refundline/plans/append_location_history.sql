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
  WHERE c.claim_loctn_cd IN ('083', '087') AND c.payee_id IS NOT NULL),
rows AS (
  SELECT CAST(c.internal_claim_num AS VARCHAR) AS ICN,
       CAST(c.xref_internal_claim_num AS VARCHAR) AS XREF_ICN,
       CAST(c.mrn_process_dt AS DATE) AS PROCESS_DT,
       CAST('200' AS VARCHAR) AS TRANSACTION_CD,
       CAST(c.medicare_src_of_coverage AS VARCHAR) AS MEDICARE_SRC_OF_COVERAGE,
       CAST(c.srvc_dt AS DATE) AS SRVC_DT,
       CAST(c.rx_srvc_ref_num AS VARCHAR) AS RX_SRVC_REF_NUM,
       TRY_CAST(coalesce(c.fill_num, 0) AS TINYINT) AS FILL_NUM,
       CAST('01' AS VARCHAR) AS SRVC_PRVDR_ID_QUALIFIER,
       CAST(CAST(c.srvc_npi_num AS VARCHAR) AS VARCHAR) AS SRVC_PRVDR_ID,
       CAST(c.prescriber_id AS VARCHAR) AS PRESCRIBER_ID,
       CAST(c.ndc_cd AS VARCHAR) AS NDC_CD,
       CAST(c.quantity_dispensed AS DECIMAL(10,3)) AS QUANTITY_DISPENSED,
       CAST(c.days_supply AS BIGINT) AS DAYS_SUPPLY,
       CAST(c.indicator_340b_yn AS BOOLEAN) AS SEC_340B_IND,
       CAST(c.orig_submitting_contract_num AS VARCHAR) AS SUBMT_CONTRACT,
       CAST(c.wac_amt AS DECIMAL(13,5)) AS WAC,
       CAST(c.mfp_amt AS DECIMAL(14,6)) AS MFP,
       CAST(c.sdra_amt AS DECIMAL(11,2)) AS SDRA,
       CAST(CASE c.pymt_pref WHEN 'Check' THEN 'CHK' WHEN 'ELEC' THEN 'ACH' WHEN 'ELCTRNC' THEN 'ACH' WHEN 'EFT' THEN 'ACH' END AS VARCHAR) AS SRVC_PRVDR_PYMT_PREF,
       CAST(c.prev_ndc_cd AS VARCHAR) AS PREV_NDC_CD,
       CAST(c.prev_rfnd_amt AS DECIMAL(11,2)) AS PREV_PYMT_AMT,
       CAST(c.prev_rfnd_pymt_dt AS DATE) AS PREV_PYMT_DT,
       CAST(c.prev_quantity_dispensed AS DECIMAL(10,3)) AS PREV_PYMT_QUANTITY,
       CAST(c.prev_rfnd_calc_mthd_cd AS VARCHAR) AS PREV_PYMT_MTHD_CD,
       CAST(c.mra_error_cd_1 AS VARCHAR) AS MRA_ERR_CD_1,
       CAST(c.mra_error_cd_2 AS VARCHAR) AS MRA_ERR_CD_2,
       CAST(c.mra_error_cd_3 AS VARCHAR) AS MRA_ERR_CD_3,
       CAST(c.mra_error_cd_4 AS VARCHAR) AS MRA_ERR_CD_4,
       CAST(c.mra_error_cd_5 AS VARCHAR) AS MRA_ERR_CD_5,
       CAST(c.mra_error_cd_6 AS VARCHAR) AS MRA_ERR_CD_6,
       CAST(c.mra_error_cd_7 AS VARCHAR) AS MRA_ERR_CD_7,
       CAST(c.mra_error_cd_8 AS VARCHAR) AS MRA_ERR_CD_8,
       CAST(c.mra_error_cd_9 AS VARCHAR) AS MRA_ERR_CD_9,
       CAST(c.mra_error_cd_10 AS VARCHAR) AS MRA_ERR_CD_10,
       CAST(c.mra_pm_yn AS BOOLEAN) AS PM_IND,
       CAST(c.mra_rfnd_calc_mthd_cd AS VARCHAR) AS PYMT_MTHD_CD,
       CAST(c.mra_rfnd_amt AS DECIMAL(11,2)) AS PYMT_AMT,
       CAST(c.mra_rfnd_dt AS DATE) AS PYMT_RPT_DT,
       CAST(c.mra_rfnd_ts AS TIMESTAMP) AS PYMT_RPT_TIME,
       CAST(c.mra_received_dt AS DATE) AS MRA_RECEIPT_DT,
       CAST(DATE '2026-11-16' AS DATE) AS CLAIM_FINAL_DT,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.paid_amt END AS DECIMAL(11,2)) AS PYMT_NET_AMT,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.credit_applied END AS DECIMAL(11,2)) AS PYMT_CREDIT,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.credit_bal END AS DECIMAL(11,2)) AS CREDIT_BAL,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.monies_paid END AS DECIMAL(11,2)) AS PYMT_MONIES,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.mfr_820_trace_num END AS VARCHAR) AS EFT_NUM,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.mfr_820_pull_dt END AS DATE) AS EFT_DT,
       CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.pymt_stus_dt END AS DATE) AS PYMT_PM_DT,
       TRY_CAST(CASE WHEN c.claim_loctn_cd = '083' THEN c.sort_key END AS TINYINT) AS SORT_KEY,
       CAST(c.received_dt AS DATE) AS RECEIVED_DT,
       CAST(c.received_id AS BIGINT) AS RECEIVED_ID,
       CAST(c.drug_id AS VARCHAR) AS DRUG_ID,
       CAST(c.m AS BIGINT) AS MANUFACTURER_ID,
       CAST(mf.mfr_ref_id AS VARCHAR) AS MFR_REF_ID,
       CAST(c.mfr_name AS VARCHAR) AS MANUFACTURER_NAME,
         CASE c.claim_loctn_cd WHEN '083' THEN '301' WHEN '087' THEN '310' END AS next_msg_cd
  FROM cand c JOIN mf ON mf.mfr_id = c.m WHERE len(c.missing) = 0),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY MANUFACTURER_ID, DRUG_ID ORDER BY SRVC_PRVDR_ID ASC NULLS LAST, ICN, RECEIVED_DT) AS INTEGER) AS file_seq
  FROM rows)
SELECT RECEIVED_DT AS received_dt, RECEIVED_ID AS received_id, ICN AS internal_claim_num, next_msg_cd AS claim_msg_cd,
       CASE next_msg_cd WHEN '301' THEN '051' WHEN '310' THEN '052' END AS claim_loctn_cd,
       '["' || next_msg_cd || '"]' AS claim_msg_cd_json, CAST(-1 AS BIGINT) AS insert_user_id, TIMESTAMP '2026-11-16 12:00:00' AS insert_ts
FROM numbered
