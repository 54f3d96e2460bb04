WITH c AS (SELECT DISTINCT received_dt, received_id, ncpdp_id FROM claim WHERE srvc_npi_num IS NULL AND ncpdp_id IS NOT NULL),
u AS (SELECT prvdr_ncpdp_id AS ncpdp_id, trim(prvdr_ncpdp_npi, ' ') AS npi, prvdr_ncpdp_hstry_vrsn_dt AS version
      FROM provider_view WHERE regexp_full_match(trim(prvdr_ncpdp_npi, ' '), '[0-9]{10}')),
n AS (SELECT ncpdp_id, count(DISTINCT npi) AS npis, min(npi) AS npi
      FROM u WHERE version = (SELECT max(version) FROM u x WHERE x.ncpdp_id = u.ncpdp_id) GROUP BY ncpdp_id)
SELECT received_dt, received_id, ncpdp_id, CASE WHEN npis = 1 THEN CAST(npi AS BIGINT) END AS srvc_npi_num,
       CASE WHEN ncpdp_id NOT IN (SELECT prvdr_ncpdp_id FROM provider_view) THEN 'unknown' WHEN npis IS NULL THEN 'no_npi'
            WHEN npis > 1 THEN 'ambiguous' ELSE 'found' END AS status
FROM c LEFT JOIN n USING (ncpdp_id)
