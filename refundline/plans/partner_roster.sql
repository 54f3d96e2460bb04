WITH p AS (SELECT DISTINCT mfr_id, drug_id FROM drug_product),
m AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id, min(mfr_name) AS mfr_name FROM drug_product GROUP BY mfr_id)
SELECT p.mfr_id, p.drug_id, m.mfr_ref_id, m.mfr_name,
       CAST(row_number() OVER (ORDER BY p.mfr_id, p.drug_id) AS INTEGER) AS roster_pos
FROM p JOIN m USING (mfr_id)
