WITH g AS (
  SELECT mra_received_dt, mra_received_id, claim_received_dt, claim_received_id, claim_file_metadata_id, internal_claim_num,
         mra_pm_yn, mra_rfnd_calc_mthd_cd, mra_rfnd_amt, mra_rfnd_dt, mra_rfnd_ts, mra_stus_cd,
         mra_error_cd_1, mra_error_cd_2, mra_error_cd_3, mra_error_cd_4, mra_error_cd_5,
         mra_error_cd_6, mra_error_cd_7, mra_error_cd_8, mra_error_cd_9, mra_error_cd_10,
         insert_user_id, insert_ts, count(*) AS copies
  FROM claim_response GROUP BY ALL)
SELECT mra_received_dt, mra_received_id, claim_received_id, copies FROM g WHERE copies > 1
