SELECT pymt_pref,
       CASE pymt_pref WHEN 'Check' THEN 'CHK' WHEN 'ELEC' THEN 'ACH' WHEN 'ELCTRNC' THEN 'ACH' WHEN 'EFT' THEN 'ACH' END AS code,
       count(DISTINCT (received_dt, received_id)) AS claims
FROM claim GROUP BY pymt_pref
