WITH j AS (SELECT *, try_cast(body AS JSON) AS jb FROM claim_message),
d AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj FROM j),
f AS (
  SELECT message_id, sent_ts, receive_count, body, obj,
       CASE WHEN obj THEN jb->>'$."rec_type"' END AS rec_type,
       CASE WHEN obj THEN jb->>'$."pde_rcvd_dt"' END AS pde_rcvd_dt,
       CASE WHEN obj THEN jb->>'$."pde_rcvd_tm"' END AS pde_rcvd_tm,
       CASE WHEN obj THEN jb->>'$."pkg_audt_key_id"' END AS pkg_audt_key_id,
       CASE WHEN obj THEN jb->>'$."adjstmt_dltn_cd"' END AS adjstmt_dltn_cd,
       CASE WHEN obj THEN jb->>'$."dos"' END AS dos,
       CASE WHEN obj THEN jb->>'$."pres_srvc_ref_no"' END AS pres_srvc_ref_no,
       CASE WHEN obj THEN jb->>'$."fill_num"' END AS fill_num,
       CASE WHEN obj THEN jb->>'$."srvc_prov_id_qlfr"' END AS srvc_prov_id_qlfr,
       CASE WHEN obj THEN jb->>'$."srvc_prov_id"' END AS srvc_prov_id,
       CASE WHEN obj THEN jb->>'$."alt_srvc_prov_id_qlfr"' END AS alt_srvc_prov_id_qlfr,
       CASE WHEN obj THEN jb->>'$."alt_srvc_prov_id"' END AS alt_srvc_prov_id,
       CASE WHEN obj THEN jb->>'$."phrmcy_srvc_type_cd"' END AS phrmcy_srvc_type_cd,
       CASE WHEN obj THEN jb->>'$."prscrbr_qlfr"' END AS prscrbr_qlfr,
       CASE WHEN obj THEN jb->>'$."prscrbr_id"' END AS prscrbr_id,
       CASE WHEN obj THEN jb->>'$."prod_srvc_id"' END AS prod_srvc_id,
       CASE WHEN obj THEN jb->>'$."qty_dspnsd"' END AS qty_dspnsd,
       CASE WHEN obj THEN jb->>'$."days_suply"' END AS days_suply,
       CASE WHEN obj THEN jb->>'$."ind_340b"' END AS ind_340b,
       CASE WHEN obj THEN jb->>'$."sub_cntrct"' END AS sub_cntrct,
       CASE WHEN obj THEN jb->>'$."clm_cntl_num"' END AS clm_cntl_num,
       CASE WHEN obj THEN jb->>'$."cardhldr_id"' END AS cardhldr_id,
       CASE WHEN obj THEN jb->>'$."data_src_cd"' END AS data_src_cd,
       CASE WHEN obj THEN jb->>'$."received_id"' END AS received_id,
       CASE WHEN obj THEN jb->>'$."received_dt"' END AS received_dt,
       CASE WHEN obj THEN jb->>'$."internal_claim_num"' END AS internal_claim_num,
       CASE WHEN obj THEN jb->>'$."curr_claim_stus_ref_cd"' END AS curr_claim_stus_ref_cd
  FROM d),
g AS (SELECT *, obj AND received_id IS NOT NULL AND received_dt IS NOT NULL AND internal_claim_num IS NOT NULL AS well_formed FROM f)
SELECT message_id, sent_ts, receive_count, CASE WHEN NOT obj THEN 'unparseable' ELSE 'missing_keys' END AS reason, body FROM g WHERE NOT well_formed
