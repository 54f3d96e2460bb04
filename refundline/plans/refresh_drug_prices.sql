SELECT ndc_cd, ndc_price_dt, ndc_unit_amt, -1 AS insert_user_id, TIMESTAMP '2026-11-16 12:00:00' AS insert_ts
FROM wholesale_price WHERE ndc_rec_cd = 'Q01' AND ndc_cd IN (SELECT ndc_cd FROM drug_product)
