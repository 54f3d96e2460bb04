WITH c AS (SELECT DISTINCT received_dt, received_id, internal_claim_num, ndc_cd, srvc_dt, quantity_dispensed FROM claim),
newest AS (
  SELECT file_name FROM price_list GROUP BY file_name
  HAVING bool_and(coalesce(regexp_full_match(ndc_cd, '[0-9]{1,11}'), false)
                  AND try_cast(mfp_per_30 AS DECIMAL(14,6)) IS NOT NULL AND try_cast(mfp_per_unit AS DECIMAL(14,6)) IS NOT NULL
                  AND try_cast(mfp_per_pkg AS DECIMAL(14,6)) IS NOT NULL
                  AND (mfp_eff_dt IS NULL OR try_strptime(mfp_eff_dt, '%Y%m%d') IS NOT NULL)
                  AND (mfp_end_dt IS NULL OR try_strptime(mfp_end_dt, '%Y%m%d') IS NOT NULL)
                  AND (asof_dt IS NULL OR try_strptime(asof_dt, '%Y%m%d') IS NOT NULL))
  ORDER BY regexp_extract(file_name, '[0-9]{8}_[0-9]{6}') DESC LIMIT 1),
m AS (
  SELECT lpad(ndc_cd, 11, '0') AS ndc_cd, line_num, CAST(mfp_per_unit AS DECIMAL(14,6)) AS mfp,
         coalesce(CAST(try_strptime(mfp_eff_dt, '%Y%m%d') AS DATE), DATE '2262-04-11') AS eff,
         coalesce(CAST(try_strptime(mfp_end_dt, '%Y%m%d') AS DATE), DATE '2262-04-11') AS until
  FROM price_list SEMI JOIN newest USING (file_name)),
p AS (
  SELECT c.*,
         (SELECT ndc_unit_amt FROM wholesale_price w
          WHERE w.ndc_cd = c.ndc_cd AND ndc_rec_cd = 'Q01' AND ndc_unit_amt IS NOT NULL AND ndc_price_dt <= srvc_dt
          ORDER BY ndc_price_dt DESC, idr_updt_ts DESC, ndc_unit_amt DESC LIMIT 1) AS wac_amt,
         (SELECT mfp FROM m WHERE m.ndc_cd = c.ndc_cd AND srvc_dt BETWEEN eff AND until ORDER BY eff DESC, line_num DESC LIMIT 1) AS mfp_amt
  FROM c)
SELECT received_dt, received_id, internal_claim_num, wac_amt, mfp_amt, round((wac_amt - mfp_amt) * quantity_dispensed, 2) AS sdra_amt FROM p
