WITH flags AS (
  SELECT src_file_name, file_row_num,
         list_filter([
           CASE WHEN regexp_matches(rec_type, '[^A-Za-z0-9 .-]') THEN 'rec_type' END,
           CASE WHEN regexp_matches(pde_rcvd_dt, '[^A-Za-z0-9 .-]') THEN 'pde_rcvd_dt' END,
           CASE WHEN regexp_matches(pde_rcvd_tm, '[^A-Za-z0-9 .-]') THEN 'pde_rcvd_tm' END,
           CASE WHEN regexp_matches(pkg_audt_key_id, '[^A-Za-z0-9 .-]') THEN 'pkg_audt_key_id' END,
           CASE WHEN regexp_matches(adjstmt_dltn_cd, '[^A-Za-z0-9 .-]') THEN 'adjstmt_dltn_cd' END,
           CASE WHEN regexp_matches(dos, '[^A-Za-z0-9 .-]') THEN 'dos' END,
           CASE WHEN regexp_matches(pres_srvc_ref_no, '[^A-Za-z0-9 .-]') THEN 'pres_srvc_ref_no' END,
           CASE WHEN regexp_matches(fill_num, '[^A-Za-z0-9 .-]') THEN 'fill_num' END,
           CASE WHEN regexp_matches(srvc_prov_id_qlfr, '[^A-Za-z0-9 .-]') THEN 'srvc_prov_id_qlfr' END,
           CASE WHEN regexp_matches(srvc_prov_id, '[^A-Za-z0-9 .-]') THEN 'srvc_prov_id' END,
           CASE WHEN regexp_matches(alt_srvc_prov_id_qlfr, '[^A-Za-z0-9 .-]') THEN 'alt_srvc_prov_id_qlfr' END,
           CASE WHEN regexp_matches(alt_srvc_prov_id, '[^A-Za-z0-9 .-]') THEN 'alt_srvc_prov_id' END,
           CASE WHEN regexp_matches(phrmcy_srvc_type_cd, '[^A-Za-z0-9 .-]') THEN 'phrmcy_srvc_type_cd' END,
           CASE WHEN regexp_matches(prscrbr_qlfr, '[^A-Za-z0-9 .-]') THEN 'prscrbr_qlfr' END,
           CASE WHEN regexp_matches(prscrbr_id, '[^A-Za-z0-9 .-]') THEN 'prscrbr_id' END,
           CASE WHEN regexp_matches(prod_srvc_id, '[^A-Za-z0-9 .-]') THEN 'prod_srvc_id' END,
           CASE WHEN regexp_matches(qty_dspnsd, '[^A-Za-z0-9 .-]') THEN 'qty_dspnsd' END,
           CASE WHEN regexp_matches(days_suply, '[^A-Za-z0-9 .-]') THEN 'days_suply' END,
           CASE WHEN regexp_matches(ind_340b, '[^A-Za-z0-9 .-]') THEN 'ind_340b' END,
           CASE WHEN regexp_matches(sub_cntrct, '[^A-Za-z0-9 .-]') THEN 'sub_cntrct' END,
           CASE WHEN regexp_matches(clm_cntl_num, '[^A-Za-z0-9 .-]') THEN 'clm_cntl_num' END,
           CASE WHEN regexp_matches(cardhldr_id, '[^A-Za-z0-9 .-]') THEN 'cardhldr_id' END
         ], lambda x: x IS NOT NULL) AS bad_columns
  FROM claim_feed)
SELECT src_file_name, file_row_num, len(bad_columns) = 0 AS clean, bad_columns FROM flags
