SELECT src_file_name, clm_cntl_num, count(*) AS n
FROM claim_feed
WHERE clm_cntl_num IS NOT NULL
GROUP BY src_file_name, clm_cntl_num
HAVING count(*) > 1
