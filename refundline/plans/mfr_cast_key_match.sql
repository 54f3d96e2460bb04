WITH t AS (SELECT DISTINCT mfr_id AS mfr_id_text FROM claim),
n AS (SELECT mfr_id_text,
             CASE WHEN regexp_full_match(trim(mfr_id_text, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(mfr_id_text, ' ' || chr(9)) AS BIGINT) END AS as_number
      FROM t)
SELECT mfr_id_text, as_number,
       coalesce(as_number IN (SELECT mfr_id FROM drug_product), false) AS matches_as_number,
       coalesce(mfr_id_text IN (SELECT CAST(mfr_id AS VARCHAR) FROM drug_product), false) AS matches_as_text
FROM n
