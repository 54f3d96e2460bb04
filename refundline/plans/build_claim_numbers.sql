WITH k AS (
  SELECT received_dt, received_id, min(internal_claim_num) AS internal_claim_num, min(data_src_cd) AS s
  FROM claim GROUP BY received_dt, received_id),
parts AS (
  SELECT *, lpad(CAST(received_id AS VARCHAR), 8, '0') AS q,
         lpad(CAST(year(received_dt) % 100 AS VARCHAR), 2, '0') || lpad(CAST(dayofyear(received_dt) AS VARCHAR), 3, '0') AS j,
         lpad(CAST(year(received_dt) AS VARCHAR), 4, '0') || lpad(CAST(dayofyear(received_dt) AS VARCHAR), 3, '0') AS jl,
         received_id BETWEEN 0 AND 99999999 AS ok
  FROM k)
SELECT received_dt, received_id, internal_claim_num,
       CASE WHEN ok THEN s || '0' || j || q END AS icn_plain,
       CASE WHEN ok THEN s || '0-' || j || '-' || substring(q, 1, 2) || '-' || substring(q, 3, 3) || '-' || substring(q, 6, 3) END AS icn_dashed,
       CASE WHEN ok THEN s || '0' || jl || q END AS icn_long_year,
       coalesce(CASE WHEN ok THEN s || '0' || j || q END = internal_claim_num, false) AS matches_stored
FROM parts
