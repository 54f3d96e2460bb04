WITH q AS (
  SELECT src_file_name, file_row_num,
         trim(srvc_prov_id_qlfr, ' ' || chr(9)) AS q1, nullif(trim(srvc_prov_id, ' ' || chr(9)), '') AS id1,
         trim(alt_srvc_prov_id_qlfr, ' ' || chr(9)) AS q2, nullif(trim(alt_srvc_prov_id, ' ' || chr(9)), '') AS id2
  FROM claim_feed)
SELECT src_file_name, file_row_num,
       CASE WHEN q1 IN ('01', '1') THEN id1 WHEN q2 IN ('01', '1') THEN id2 END AS npi,
       CASE WHEN q1 IN ('07', '7') THEN id1 WHEN q2 IN ('07', '7') THEN id2 END AS ncpdp_id
FROM q
