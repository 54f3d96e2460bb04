WITH rows AS (SELECT DISTINCT * FROM claim_feed),
parsed AS (
  SELECT rows.*,
         regexp_matches(src_file_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet$') AS m,
         try_strptime(regexp_extract(src_file_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet$', 3) || regexp_extract(src_file_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet$', 4), '%Y%m%d%H%M%S') AS ts,
         CASE regexp_extract(src_file_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet$', 1)
           WHEN 'RXSWITCH' THEN '0' WHEN 'PBMNORTH' THEN '1' WHEN 'PBMSOUTH' THEN '2'
           WHEN 'MAILRX' THEN '3' WHEN 'SPECRX' THEN '4' WHEN 'CLINRX' THEN '5' END AS code
  FROM rows),
checked_rows AS (SELECT *, coalesce(m AND ts IS NOT NULL AND code IS NOT NULL, false) AS valid_name FROM parsed),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY ts, src_file_name, file_row_num, rec_type ASC NULLS FIRST, pde_rcvd_dt ASC NULLS FIRST, pde_rcvd_tm ASC NULLS FIRST, pkg_audt_key_id ASC NULLS FIRST, adjstmt_dltn_cd ASC NULLS FIRST, dos ASC NULLS FIRST, pres_srvc_ref_no ASC NULLS FIRST, fill_num ASC NULLS FIRST, srvc_prov_id_qlfr ASC NULLS FIRST, srvc_prov_id ASC NULLS FIRST, alt_srvc_prov_id_qlfr ASC NULLS FIRST, alt_srvc_prov_id ASC NULLS FIRST, phrmcy_srvc_type_cd ASC NULLS FIRST, prscrbr_qlfr ASC NULLS FIRST, prscrbr_id ASC NULLS FIRST, prod_srvc_id ASC NULLS FIRST, qty_dspnsd ASC NULLS FIRST, days_suply ASC NULLS FIRST, ind_340b ASC NULLS FIRST, sub_cntrct ASC NULLS FIRST, clm_cntl_num ASC NULLS FIRST, cardhldr_id ASC NULLS FIRST, err_rec_cnt ASC NULLS FIRST, err_cd1 ASC NULLS FIRST, err_cd2 ASC NULLS FIRST, err_cd3 ASC NULLS FIRST, err_cd4 ASC NULLS FIRST, err_cd5 ASC NULLS FIRST, err_cd6 ASC NULLS FIRST, err_cd7 ASC NULLS FIRST, err_cd8 ASC NULLS FIRST, err_cd9 ASC NULLS FIRST, err_cd10 ASC NULLS FIRST) AS received_id
  FROM checked_rows WHERE valid_name),
tagged AS (
  SELECT *,
         CASE WHEN clm_cntl_num IS NOT NULL
                   AND received_id > min(received_id) OVER (PARTITION BY src_file_name, clm_cntl_num) THEN 'duplicate'
              WHEN coalesce(regexp_matches(rec_type, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(pde_rcvd_dt, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(pde_rcvd_tm, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(pkg_audt_key_id, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(adjstmt_dltn_cd, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(dos, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(pres_srvc_ref_no, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(fill_num, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(srvc_prov_id_qlfr, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(srvc_prov_id, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(alt_srvc_prov_id_qlfr, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(alt_srvc_prov_id, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(phrmcy_srvc_type_cd, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(prscrbr_qlfr, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(prscrbr_id, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(prod_srvc_id, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(qty_dspnsd, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(days_suply, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(ind_340b, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(sub_cntrct, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(clm_cntl_num, '[^A-Za-z0-9 .-]'), false)
       OR coalesce(regexp_matches(cardhldr_id, '[^A-Za-z0-9 .-]'), false) THEN 'special_char'
              ELSE 'accepted' END AS outcome
  FROM numbered)
SELECT received_id,
       CAST(ts AS DATE) AS received_dt,
       code || '0' || lpad(CAST(year(ts) % 100 AS VARCHAR), 2, '0') || lpad(CAST(dayofyear(ts) AS VARCHAR), 3, '0')
         || lpad(CAST(received_id AS VARCHAR), 8, '0') AS internal_claim_num,
       code AS data_src_cd, src_file_name, file_row_num, clm_cntl_num, prod_srvc_id,
       CASE WHEN regexp_full_match(trim(qty_dspnsd, ' ' || chr(9)), '[0-9]+') THEN
         lpad(CAST(CAST(trim(qty_dspnsd, ' ' || chr(9)) AS HUGEINT) // 1000 AS VARCHAR) || '.'
              || lpad(CAST(CAST(trim(qty_dspnsd, ' ' || chr(9)) AS HUGEINT) % 1000 AS VARCHAR), 3, '0'), 11, '0') END AS qty_dspnsd,
       'ING' AS claim_stus_ref_cd
FROM tagged WHERE outcome = 'accepted'
