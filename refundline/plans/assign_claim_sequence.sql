SELECT src_file_name, file_row_num,
       1000001 + row_number() OVER (ORDER BY src_file_name, file_row_num) - 1 AS seq,
       1000001 + count(*) OVER () AS next_value
FROM claim_feed
