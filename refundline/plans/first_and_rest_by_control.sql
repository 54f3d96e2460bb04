SELECT src_file_name, file_row_num, clm_cntl_num,
       CASE WHEN clm_cntl_num IS NULL THEN 'first'
            WHEN row_number() OVER (PARTITION BY src_file_name, clm_cntl_num ORDER BY file_row_num) = 1 THEN 'first'
            ELSE 'duplicate' END AS role
FROM claim_feed
