SELECT claim_file_type_cd, count(*) AS files,
       count(*) FILTER (WHERE claim_file_stus_cd = 'COMPLETED') AS completed,
       max(insert_ts) AS last_insert_ts,
       coalesce(max(insert_ts) + INTERVAL 5 MINUTE, TIMESTAMP '1900-01-01 00:00:00') AS bookmark_ts
FROM file_manifest GROUP BY claim_file_type_cd
