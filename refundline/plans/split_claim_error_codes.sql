WITH codes AS (
  SELECT src_file_name, file_row_num, 1 AS err_seq, err_cd1 AS c FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 2, err_cd2 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 3, err_cd3 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 4, err_cd4 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 5, err_cd5 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 6, err_cd6 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 7, err_cd7 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 8, err_cd8 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 9, err_cd9 FROM claim_feed UNION ALL
  SELECT src_file_name, file_row_num, 10, err_cd10 FROM claim_feed)
SELECT src_file_name, file_row_num, err_seq, trim(c, ' ' || chr(9)) AS err_cd
FROM codes
WHERE c IS NOT NULL AND trim(c, ' ' || chr(9)) <> ''
