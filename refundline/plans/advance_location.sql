WITH c AS (SELECT DISTINCT ON (received_dt, received_id) *, CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS m FROM claim),
p AS (SELECT DISTINCT ON (received_dt, received_id) * FROM claim_pricing),
mf AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id, min(mfr_name) AS mfr_name FROM drug_product GROUP BY mfr_id),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_received_dt, claim_received_id
                                                  ORDER BY mra_received_dt DESC, mra_received_id DESC) AS rn
                      FROM claim_response) WHERE rn = 1),
ue AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY internal_claim_num
                      ORDER BY insert_ts DESC NULLS FIRST, mra_error_cd ASC NULLS LAST, claim_file_metadata_id ASC) AS rn
                      FROM (SELECT DISTINCT * FROM response_error WHERE mrn_sent = false)) WHERE rn = 1),
notices AS (SELECT CAST(c.internal_claim_num AS VARCHAR) AS ICN,
       CAST(c.xref_internal_claim_num AS VARCHAR) AS XREF_ICN,
       CAST(coalesce(c.mrn_process_dt, DATE '2026-11-16') AS DATE) AS PROCESS_DT,
       CAST(c.mrn_txn_cd AS VARCHAR) AS TRANSACTION_CD,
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
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_1,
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
       CAST(c.received_dt AS DATE) AS RECEIVED_DT,
       CAST(c.received_id AS BIGINT) AS RECEIVED_ID,
       CAST(c.drug_id AS VARCHAR) AS DRUG_ID,
       CAST(c.m AS BIGINT) AS MANUFACTURER_ID,
       CAST(mf.mfr_ref_id AS VARCHAR) AS MFR_REF_ID,
       CAST(c.mfr_name AS VARCHAR) AS MANUFACTURER_NAME, 'new' AS kind
FROM c JOIN mf ON mf.mfr_id = c.m
LEFT JOIN p ON p.received_dt = c.received_dt AND p.received_id = c.received_id
WHERE c.claim_loctn_cd = '011'
UNION ALL BY NAME
SELECT CAST(c.internal_claim_num AS VARCHAR) AS ICN,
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
       CAST(lr.mra_error_cd_1 AS VARCHAR) AS MRA_ERR_CD_1,
       CAST(lr.mra_error_cd_2 AS VARCHAR) AS MRA_ERR_CD_2,
       CAST(lr.mra_error_cd_3 AS VARCHAR) AS MRA_ERR_CD_3,
       CAST(lr.mra_error_cd_4 AS VARCHAR) AS MRA_ERR_CD_4,
       CAST(lr.mra_error_cd_5 AS VARCHAR) AS MRA_ERR_CD_5,
       CAST(lr.mra_error_cd_6 AS VARCHAR) AS MRA_ERR_CD_6,
       CAST(lr.mra_error_cd_7 AS VARCHAR) AS MRA_ERR_CD_7,
       CAST(lr.mra_error_cd_8 AS VARCHAR) AS MRA_ERR_CD_8,
       CAST(lr.mra_error_cd_9 AS VARCHAR) AS MRA_ERR_CD_9,
       CAST(lr.mra_error_cd_10 AS VARCHAR) AS MRA_ERR_CD_10,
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
       CAST(c.received_dt AS DATE) AS RECEIVED_DT,
       CAST(c.received_id AS BIGINT) AS RECEIVED_ID,
       CAST(c.drug_id AS VARCHAR) AS DRUG_ID,
       CAST(c.m AS BIGINT) AS MANUFACTURER_ID,
       CAST(mf.mfr_ref_id AS VARCHAR) AS MFR_REF_ID,
       CAST(c.mfr_name AS VARCHAR) AS MANUFACTURER_NAME, 'resend' AS kind
FROM c JOIN mf ON mf.mfr_id = c.m
JOIN lr ON lr.claim_received_dt = c.received_dt AND lr.claim_received_id = c.received_id
LEFT JOIN p ON p.received_dt = c.received_dt AND p.received_id = c.received_id
WHERE c.claim_loctn_cd = '012'
UNION ALL BY NAME
SELECT CAST(e.internal_claim_num AS VARCHAR) AS ICN,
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
LEFT JOIN p ON p.received_dt = e.claim_received_dt AND p.received_id = e.claim_received_id),
roster AS (SELECT DISTINCT d.mfr_id, d.drug_id, mf.mfr_ref_id, mf.mfr_name FROM drug_product d JOIN mf USING (mfr_id)),
missing AS (SELECT r.* FROM roster r WHERE NOT EXISTS (
  SELECT 1 FROM notices n WHERE n.MANUFACTURER_ID = r.mfr_id AND n.DRUG_ID = r.drug_id)),
rows AS (SELECT * FROM notices UNION ALL BY NAME SELECT CAST('999999999999999' AS VARCHAR) AS ICN,
       CAST('999999999999999' AS VARCHAR) AS XREF_ICN,
       CAST(DATE '2026-11-16' AS DATE) AS PROCESS_DT,
       CAST('099' AS VARCHAR) AS TRANSACTION_CD,
       CAST(NULL AS VARCHAR) AS MEDICARE_SRC_OF_COVERAGE,
       CAST(NULL AS DATE) AS SRVC_DT,
       CAST(NULL AS VARCHAR) AS RX_SRVC_REF_NUM,
       CAST(NULL AS TINYINT) AS FILL_NUM,
       CAST(NULL AS VARCHAR) AS SRVC_PRVDR_ID_QUALIFIER,
       CAST(NULL AS VARCHAR) AS SRVC_PRVDR_ID,
       CAST(NULL AS VARCHAR) AS PRESCRIBER_ID,
       CAST(NULL AS VARCHAR) AS NDC_CD,
       CAST(NULL AS DECIMAL(10,3)) AS QUANTITY_DISPENSED,
       CAST(NULL AS BIGINT) AS DAYS_SUPPLY,
       CAST(NULL AS BOOLEAN) AS SEC_340B_IND,
       CAST(NULL AS VARCHAR) AS SUBMT_CONTRACT,
       CAST(NULL AS DECIMAL(13,5)) AS WAC,
       CAST(NULL AS DECIMAL(14,6)) AS MFP,
       CAST(NULL AS DECIMAL(11,2)) AS SDRA,
       CAST(NULL AS VARCHAR) AS SRVC_PRVDR_PYMT_PREF,
       CAST(NULL AS VARCHAR) AS PREV_NDC_CD,
       CAST(NULL AS DECIMAL(11,2)) AS PREV_PYMT_AMT,
       CAST(NULL AS DATE) AS PREV_PYMT_DT,
       CAST(NULL AS DECIMAL(10,3)) AS PREV_PYMT_QUANTITY,
       CAST(NULL AS VARCHAR) AS PREV_PYMT_MTHD_CD,
       CAST(NULL AS VARCHAR) AS MRA_ERR_CD_1,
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
       CAST(NULL AS TINYINT) AS SORT_KEY,
       CAST(NULL AS DATE) AS RECEIVED_DT,
       CAST(NULL AS BIGINT) AS RECEIVED_ID,
       CAST(drug_id AS VARCHAR) AS DRUG_ID,
       CAST(mfr_id AS BIGINT) AS MANUFACTURER_ID,
       CAST(mfr_ref_id AS VARCHAR) AS MFR_REF_ID,
       CAST(mfr_name AS VARCHAR) AS MANUFACTURER_NAME, 'heartbeat' AS kind FROM missing),
ordered AS (
  SELECT * EXCLUDE (PROCESS_DT),
         CAST(row_number() OVER f AS INTEGER) AS file_seq,
         last_value(PROCESS_DT IGNORE NULLS) OVER (f ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PROCESS_DT
  FROM rows
  WINDOW f AS (PARTITION BY MANUFACTURER_ID, DRUG_ID ORDER BY SRVC_PRVDR_ID ASC NULLS LAST, ICN, RECEIVED_DT, TRANSACTION_CD, kind)),
checked_rows AS (
  SELECT *,
         (kind <> 'heartbeat' AND (ICN IS NULL OR PROCESS_DT IS NULL OR TRANSACTION_CD IS NULL OR MEDICARE_SRC_OF_COVERAGE IS NULL OR SRVC_DT IS NULL OR RX_SRVC_REF_NUM IS NULL OR FILL_NUM IS NULL OR SRVC_PRVDR_ID_QUALIFIER IS NULL OR SRVC_PRVDR_ID IS NULL OR PRESCRIBER_ID IS NULL OR NDC_CD IS NULL OR QUANTITY_DISPENSED IS NULL OR DAYS_SUPPLY IS NULL OR SUBMT_CONTRACT IS NULL OR MFP IS NULL))
         OR NOT EXISTS (SELECT 1 FROM roster r WHERE r.mfr_id = ordered.MANUFACTURER_ID AND r.drug_id = ordered.DRUG_ID) AS withheld,
         CASE WHEN kind IN ('new', 'resend') THEN CASE WHEN coalesce(TRANSACTION_CD IN ('001', '002'), false) THEN '051' ELSE '052' END END AS next_msg_cd
  FROM ordered),
locmap AS (SELECT * FROM (VALUES ('051', '021'), ('052', '031'), ('201', '050'), ('155', '301'), ('301', '051'), ('310', '052')) AS t(msg, loc))
SELECT DISTINCT j.RECEIVED_DT AS received_dt, j.RECEIVED_ID AS received_id, j.ICN AS internal_claim_num,
       c.claim_loctn_cd AS old_loctn_cd, j.next_msg_cd AS claim_msg_cd,
       coalesce(l.loc, c.claim_loctn_cd) AS new_loctn_cd, l.loc IS NOT NULL AS moved
FROM checked_rows j JOIN c ON c.received_dt = j.RECEIVED_DT AND c.received_id = j.RECEIVED_ID
LEFT JOIN locmap l ON l.msg = j.next_msg_cd
WHERE NOT j.withheld AND j.kind IN ('new', 'resend')
