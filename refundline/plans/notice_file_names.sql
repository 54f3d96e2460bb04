WITH p AS (SELECT DISTINCT mfr_id, drug_id FROM drug_product),
m AS (SELECT mfr_id, min(mfr_ref_id) AS mfr_ref_id FROM drug_product GROUP BY mfr_id)
SELECT p.mfr_id, p.drug_id,
       m.mfr_ref_id || '_' || p.drug_id || '_MRN_prod_20261116_120000.parquet' AS file_name,
       'mfr-' || CAST(p.mfr_id AS VARCHAR) || '/mrn/' || p.drug_id || '/' AS folder,
       TIMESTAMP '2026-11-16 12:00:00' AS insert_ts
FROM p JOIN m USING (mfr_id)
