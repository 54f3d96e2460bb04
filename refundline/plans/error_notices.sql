WITH c AS (SELECT DISTINCT ON (received_dt, received_id) *, CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS m FROM claim),
p AS (SELECT DISTINCT ON (received_dt, received_id) * FROM claim_pricing),
mf AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id, min(mfr_name) AS mfr_name FROM drug_product GROUP BY mfr_id),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_received_dt, claim_received_id
                                                  ORDER BY mra_received_dt DESC, mra_received_id DESC) AS rn
                      FROM claim_response) WHERE rn = 1),
ue AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY internal_claim_num
                      ORDER BY insert_ts DESC NULLS FIRST, mra_error_cd ASC NULLS LAST, claim_file_metadata_id ASC) AS rn
                      FROM (SELECT DISTINCT * FROM response_error WHERE mrn_sent = false)) WHERE rn = 1)
SELECT ICN, XREF_ICN, PROCESS_DT, TRANSACTION_CD, MEDICARE_SRC_OF_COVERAGE, SRVC_DT, RX_SRVC_REF_NUM, FILL_NUM, SRVC_PRVDR_ID_QUALIFIER, SRVC_PRVDR_ID, PRESCRIBER_ID, NDC_CD, QUANTITY_DISPENSED, DAYS_SUPPLY, SEC_340B_IND, SUBMT_CONTRACT, WAC, MFP, SDRA, SRVC_PRVDR_PYMT_PREF, PREV_NDC_CD, PREV_PYMT_AMT, PREV_PYMT_DT, PREV_PYMT_QUANTITY, PREV_PYMT_MTHD_CD, MRA_ERR_CD_1, MRA_ERR_CD_2, MRA_ERR_CD_3, MRA_ERR_CD_4, MRA_ERR_CD_5, MRA_ERR_CD_6, MRA_ERR_CD_7, MRA_ERR_CD_8, MRA_ERR_CD_9, MRA_ERR_CD_10, PM_IND, PYMT_MTHD_CD, PYMT_AMT, PYMT_RPT_DT, PYMT_RPT_TIME, MRA_RECEIPT_DT, CLAIM_FINAL_DT, PYMT_NET_AMT, PYMT_CREDIT, CREDIT_BAL, PYMT_MONIES, EFT_NUM, EFT_DT, PYMT_PM_DT, SORT_KEY, RECEIVED_DT, RECEIVED_ID, DRUG_ID, MANUFACTURER_ID, MFR_REF_ID, MANUFACTURER_NAME FROM (SELECT CAST(e.internal_claim_num AS VARCHAR) AS ICN,
       CAST(c.xref_internal_claim_num AS VARCHAR) AS XREF_ICN,
       CAST(c.mrn_process_dt AS DATE) AS PROCESS_DT,
       CAST('090' AS VARCHAR) AS TRANSACTION_CD,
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
       CAST(p.wac_amt AS DECIMAL(13,5)) AS WAC,
       CAST(p.mfp_amt AS DECIMAL(14,6)) AS MFP,
       CAST(p.sdra_amt AS DECIMAL(11,2)) AS SDRA,
       CAST(CASE c.pymt_pref WHEN 'Check' THEN 'CHK' WHEN 'ELEC' THEN 'ACH' WHEN 'ELCTRNC' THEN 'ACH' WHEN 'EFT' THEN 'ACH' END AS VARCHAR) AS SRVC_PRVDR_PYMT_PREF,
       CAST(p.prev_ndc_cd AS VARCHAR) AS PREV_NDC_CD,
       CAST(p.prev_rfnd_amt AS DECIMAL(11,2)) AS PREV_PYMT_AMT,
       CAST(p.prev_rfnd_pymt_dt AS DATE) AS PREV_PYMT_DT,
       CAST(p.prev_quantity_dispensed AS DECIMAL(10,3)) AS PREV_PYMT_QUANTITY,
       CAST(p.prev_rfnd_calc_mthd_cd AS VARCHAR) AS PREV_PYMT_MTHD_CD,
       CAST(e.mra_error_cd AS VARCHAR) AS MRA_ERR_CD_1,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_2,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_3,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_4,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_5,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_6,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_7,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_8,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_9,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_10,
       CAST(NULL AS BOOLEAN) AS PM_IND,
       CAST(NULL AS VARCHAR) AS PYMT_MTHD_CD,
       CAST(NULL AS DECIMAL(11,2)) AS PYMT_AMT,
       CAST(NULL AS DATE) AS PYMT_RPT_DT,
       CAST(NULL AS TIMESTAMP) AS PYMT_RPT_TIME,
       CAST(NULL AS DATE) AS MRA_RECEIPT_DT,
       CAST(NULL AS DATE) AS CLAIM_FINAL_DT,
       CAST(NULL AS DECIMAL(11,2)) AS PYMT_NET_AMT,
       CAST(NULL AS DECIMAL(11,2)) AS PYMT_CREDIT,
       CAST(NULL AS DECIMAL(11,2)) AS CREDIT_BAL,
       CAST(NULL AS DECIMAL(11,2)) AS PYMT_MONIES,
       CAST(NULL AS VARCHAR) AS EFT_NUM,
       CAST(NULL AS DATE) AS EFT_DT,
       CAST(NULL AS DATE) AS PYMT_PM_DT,
       TRY_CAST(NULL AS TINYINT) AS SORT_KEY,
       CAST(e.claim_received_dt AS DATE) AS RECEIVED_DT,
       CAST(e.claim_received_id AS BIGINT) AS RECEIVED_ID,
       CAST(fm.drug_id AS VARCHAR) AS DRUG_ID,
       CAST(fm.mfr_id AS BIGINT) AS MANUFACTURER_ID,
       CAST(mf.mfr_ref_id AS VARCHAR) AS MFR_REF_ID,
       CAST(mf.mfr_name AS VARCHAR) AS MANUFACTURER_NAME, 'error' AS kind
FROM ue e JOIN file_manifest fm ON fm.claim_file_metadata_id = e.claim_file_metadata_id
LEFT JOIN mf ON mf.mfr_id = fm.mfr_id
LEFT JOIN c ON c.received_dt = e.claim_received_dt AND c.received_id = e.claim_received_id
LEFT JOIN p ON p.received_dt = e.claim_received_dt AND p.received_id = e.claim_received_id)
