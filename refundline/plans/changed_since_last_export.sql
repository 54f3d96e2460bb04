WITH b AS (
  SELECT coalesce(max(insert_ts) + INTERVAL 5 MINUTE, TIMESTAMP '1900-01-01 00:00:00') AS bookmark_ts
  FROM file_manifest WHERE claim_file_type_cd = '006')
SELECT bank_file_dtl_id, payee_id, refresh_ts, b.bookmark_ts
FROM bank_detail, b WHERE refresh_ts > b.bookmark_ts
