WITH r AS (
  SELECT *,
         coalesce(regexp_full_match(ndc_cd, '[0-9]{1,11}'), false)
         AND coalesce(regexp_full_match(mfp_per_30, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND try_cast(mfp_per_30 AS DECIMAL(14,6)) IS NOT NULL
         AND coalesce(regexp_full_match(mfp_per_unit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND try_cast(mfp_per_unit AS DECIMAL(14,6)) IS NOT NULL
         AND coalesce(regexp_full_match(mfp_per_pkg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND try_cast(mfp_per_pkg AS DECIMAL(14,6)) IS NOT NULL
         AND (mfp_eff_dt IS NULL OR (regexp_full_match(mfp_eff_dt, '[0-9]{8}') AND try_strptime(mfp_eff_dt, '%Y%m%d') IS NOT NULL))
         AND (mfp_end_dt IS NULL OR (regexp_full_match(mfp_end_dt, '[0-9]{8}') AND try_strptime(mfp_end_dt, '%Y%m%d') IS NOT NULL))
         AND (asof_dt IS NULL OR (regexp_full_match(asof_dt, '[0-9]{8}') AND try_strptime(asof_dt, '%Y%m%d') IS NOT NULL)) AS ok
  FROM price_list),
f AS (
  SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS bad_rows, count(*) FILTER (WHERE NOT ok) = 0 AS good,
         try_strptime(regexp_extract(file_name, '([0-9]{8})_([0-9]{6})', 1) || regexp_extract(file_name, '([0-9]{8})_([0-9]{6})', 2), '%Y%m%d%H%M%S') AS stamp
  FROM r GROUP BY file_name)
, s AS (SELECT file_name, rows, bad_rows, good,
       coalesce(file_name = (SELECT arg_max(file_name, (stamp, file_name)) FROM f WHERE good), false) AS chosen
FROM f)
SELECT p.file_name, p.line_num, ipay_year, drug_id, drug_name, active_ingredient, ndc_9, CASE WHEN length(ndc_cd) >= 11 THEN ndc_cd ELSE lpad(ndc_cd, 11, '0') END AS ndc_cd, xref_ndc_11, coalesce(CAST(try_strptime(mfp_eff_dt, '%Y%m%d') AS DATE), DATE '2262-04-11') AS mfp_eff_dt, coalesce(CAST(try_strptime(mfp_end_dt, '%Y%m%d') AS DATE), DATE '2262-04-11') AS mfp_end_dt, try_cast(mfp_per_30 AS DECIMAL(14,6)) AS mfp_per_30, try_cast(mfp_per_unit AS DECIMAL(14,6)) AS mfp_per_unit, try_cast(mfp_per_pkg AS DECIMAL(14,6)) AS mfp_per_pkg, coalesce(CAST(try_strptime(asof_dt, '%Y%m%d') AS DATE), DATE '2262-04-11') AS asof_dt, type_of_update, remarks
FROM price_list p WHERE p.file_name IN (SELECT file_name FROM s WHERE chosen)
