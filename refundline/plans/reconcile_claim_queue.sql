WITH j AS (SELECT *, try_cast(body AS JSON) AS jb FROM claim_message),
f AS (
  SELECT sent_ts, receive_count, body, jb->>'$."received_id"' AS id, jb->>'$."received_dt"' AS dt, jb->>'$."internal_claim_num"' AS icn,
         jb->>'$."data_src_cd"' AS src, jb->>'$."prod_srvc_id"' AS ndc
  FROM j WHERE coalesce(json_type(jb) = 'OBJECT', false)),
g AS (
  SELECT *, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS received_dt, try_cast(id AS BIGINT) AS received_id
  FROM f WHERE icn IS NOT NULL AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(id, '[0-9]+')),
l AS (SELECT received_dt, received_id, count(*) AS deliveries, arg_max({'icn': icn, 'src': src, 'ndc': ndc}, (sent_ts, receive_count, body)) AS m
      FROM g WHERE received_dt IS NOT NULL AND received_id IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT received_dt, received_id, internal_claim_num, data_src_cd, ndc_cd FROM claim)
SELECT received_dt, received_id, coalesce(deliveries, 0) AS deliveries,
       CASE WHEN deliveries IS NULL THEN 'lost' WHEN internal_claim_num IS NULL THEN 'unknown'
            WHEN m.icn IS DISTINCT FROM internal_claim_num OR m.src IS DISTINCT FROM data_src_cd OR m.ndc IS DISTINCT FROM ndc_cd THEN 'differs'
            ELSE 'same' END AS status
FROM c FULL JOIN l USING (received_dt, received_id)
