SELECT src_file_name,
       split_part(src_file_name, '_', 1) AS src,
       CASE split_part(src_file_name, '_', 1)
         WHEN 'RXSWITCH' THEN '0' WHEN 'PBMNORTH' THEN '1' WHEN 'PBMSOUTH' THEN '2'
         WHEN 'MAILRX' THEN '3' WHEN 'SPECRX' THEN '4' WHEN 'CLINRX' THEN '5' ELSE '0' END AS data_src_cd
FROM (SELECT DISTINCT src_file_name FROM claim_feed)
