WITH used AS (
  SELECT ndc_cd, count(DISTINCT (received_dt, received_id)) AS claims FROM claim WHERE ndc_cd IS NOT NULL GROUP BY ndc_cd)
SELECT u.ndc_cd, (SELECT min(p.drug_id) FROM drug_product p WHERE p.ndc_cd = u.ndc_cd) AS drug_id, u.claims
FROM used u
