WITH places(claim_msg_cd, place) AS (VALUES ('001', '001'), ('002', '101'), ('003', '101'), ('004', '101'), ('005', '001'), ('006', '101')),
c AS (
  SELECT DISTINCT received_dt, received_id, c.internal_claim_num, wac_amt, mfp_amt, de_enrollment_stus, payee_id,
         CASE WHEN regexp_full_match(trim(mfr_id, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id, ' ' || chr(9)) AS BIGINT) END AS mfr
  FROM claim c LEFT JOIN claim_pricing USING (received_dt, received_id) WHERE claim_loctn_cd = '000'),
wrong AS (
  SELECT received_dt, received_id, internal_claim_num, '002' AS claim_msg_cd FROM c WHERE coalesce(mfr NOT IN (SELECT mfr_id FROM drug_product), true)
  UNION ALL SELECT received_dt, received_id, internal_claim_num, '003' FROM c WHERE wac_amt IS NULL
  UNION ALL SELECT received_dt, received_id, internal_claim_num, '004' FROM c WHERE mfp_amt IS NULL
  UNION ALL SELECT received_dt, received_id, internal_claim_num, '005' FROM c WHERE de_enrollment_stus IS DISTINCT FROM 'ENROLLED'
  UNION ALL SELECT received_dt, received_id, internal_claim_num, '006' FROM c WHERE coalesce(payee_id NOT IN (SELECT payee_id FROM bank_detail), true)),
m AS (SELECT * FROM wrong UNION ALL SELECT received_dt, received_id, internal_claim_num, '001' FROM c ANTI JOIN wrong USING (received_dt, received_id)),
v AS (SELECT received_dt, received_id, min(CASE WHEN place <> '001' THEN claim_msg_cd || place END) AS elsewhere FROM m JOIN places USING (claim_msg_cd) GROUP BY ALL)
SELECT received_dt, received_id, internal_claim_num, claim_msg_cd, coalesce(elsewhere[4:], '001') AS new_loctn_cd, elsewhere IS NULL AS notice_ready
FROM m JOIN v USING (received_dt, received_id)
