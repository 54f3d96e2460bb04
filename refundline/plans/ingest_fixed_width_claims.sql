WITH cut AS (SELECT file_name, line_num, substring(line, 1, 305) AS l FROM claim_text),
typed AS (
  SELECT file_name, line_num, length(l) AS len,
         trim(CASE WHEN length(l) >= 1 THEN substring(l, 1, 3) END, ' ' || chr(9)) AS record_id,
         CASE WHEN trim(CASE WHEN length(l) >= 4 THEN substring(l, 4, 7) END, ' ' || chr(9)) = '' THEN 0 WHEN regexp_full_match(trim(CASE WHEN length(l) >= 4 THEN substring(l, 4, 7) END, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(CASE WHEN length(l) >= 4 THEN substring(l, 4, 7) END, ' ' || chr(9)) AS INTEGER) END AS sequence_no,
         trim(CASE WHEN length(l) >= 11 THEN substring(l, 11, 2) END, ' ' || chr(9)) AS responsecode,
         trim(CASE WHEN length(l) >= 13 THEN substring(l, 13, 1) END, ' ' || chr(9)) AS adj_deletioncode,
         CASE WHEN regexp_full_match(trim(CASE WHEN length(l) >= 14 THEN substring(l, 14, 8) END, ' ' || chr(9)), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN length(l) >= 14 THEN substring(l, 14, 8) END, ' ' || chr(9)), '%Y%m%d') AS DATE) END AS date_of_service,
         CASE WHEN trim(CASE WHEN length(l) >= 22 THEN substring(l, 22, 12) END, ' ' || chr(9)) = '' THEN 0 WHEN regexp_full_match(trim(CASE WHEN length(l) >= 22 THEN substring(l, 22, 12) END, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(CASE WHEN length(l) >= 22 THEN substring(l, 22, 12) END, ' ' || chr(9)) AS BIGINT) END AS pres_serviceref_no,
         CASE WHEN trim(CASE WHEN length(l) >= 34 THEN substring(l, 34, 2) END, ' ' || chr(9)) = '' THEN 0 WHEN regexp_full_match(trim(CASE WHEN length(l) >= 34 THEN substring(l, 34, 2) END, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(CASE WHEN length(l) >= 34 THEN substring(l, 34, 2) END, ' ' || chr(9)) AS INTEGER) END AS fill_number,
         trim(CASE WHEN length(l) >= 36 THEN substring(l, 36, 2) END, ' ' || chr(9)) AS service_providerId_qual,
         trim(CASE WHEN length(l) >= 38 THEN substring(l, 38, 15) END, ' ' || chr(9)) AS service_provider_id,
         trim(CASE WHEN length(l) >= 53 THEN substring(l, 53, 2) END, ' ' || chr(9)) AS alter_service_provid_qual,
         trim(CASE WHEN length(l) >= 55 THEN substring(l, 55, 15) END, ' ' || chr(9)) AS alter_service_provid_id,
         trim(CASE WHEN length(l) >= 70 THEN substring(l, 70, 2) END, ' ' || chr(9)) AS prescriberId_qual,
         trim(CASE WHEN length(l) >= 72 THEN substring(l, 72, 35) END, ' ' || chr(9)) AS prescriber_id,
         trim(CASE WHEN length(l) >= 147 THEN substring(l, 147, 40) END, ' ' || chr(9)) AS product_service_id,
         CASE WHEN trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)) = '' THEN CAST(0 AS DECIMAL(10,3)) WHEN regexp_full_match(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), '[0-9]*\.[0-9]*') AND regexp_matches(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), '[0-9]') THEN try_cast('0' || split_part(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), '.', 1) || '.' || left(split_part(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), '.', 2), 3) || '0' AS DECIMAL(10,3)) WHEN regexp_full_match(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), '[0-9]+') THEN try_cast(CASE WHEN length(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9))) > 7 THEN left(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), 7) || '.' || substring(trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)), 8) ELSE trim(CASE WHEN length(l) >= 187 THEN substring(l, 187, 10) END, ' ' || chr(9)) END AS DECIMAL(10,3)) END AS qty_dispensed,
         CASE WHEN trim(CASE WHEN length(l) >= 197 THEN substring(l, 197, 3) END, ' ' || chr(9)) = '' THEN 0 WHEN regexp_full_match(trim(CASE WHEN length(l) >= 197 THEN substring(l, 197, 3) END, ' ' || chr(9)), '[0-9]+') THEN try_cast(trim(CASE WHEN length(l) >= 197 THEN substring(l, 197, 3) END, ' ' || chr(9)) AS INTEGER) END AS days_supply,
         trim(CASE WHEN length(l) >= 200 THEN substring(l, 200, 1) END, ' ' || chr(9)) AS indicator,
         trim(CASE WHEN length(l) >= 241 THEN substring(l, 241, 5) END, ' ' || chr(9)) AS orgi_submit_cont,
         trim(CASE WHEN length(l) >= 246 THEN substring(l, 246, 40) END, ' ' || chr(9)) AS claim_control_no,
         trim(CASE WHEN length(l) >= 286 THEN substring(l, 286, 20) END, ' ' || chr(9)) AS card_holder_id,
         length(l) >= 1 AS p_record_id,
         length(l) >= 4 AS p_sequence_no,
         length(l) >= 11 AS p_responsecode,
         length(l) >= 13 AS p_adj_deletioncode,
         length(l) >= 14 AS p_date_of_service,
         length(l) >= 22 AS p_pres_serviceref_no,
         length(l) >= 34 AS p_fill_number,
         length(l) >= 36 AS p_service_providerId_qual,
         length(l) >= 38 AS p_service_provider_id,
         length(l) >= 53 AS p_alter_service_provid_qual,
         length(l) >= 55 AS p_alter_service_provid_id,
         length(l) >= 70 AS p_prescriberId_qual,
         length(l) >= 72 AS p_prescriber_id,
         length(l) >= 147 AS p_product_service_id,
         length(l) >= 187 AS p_qty_dispensed,
         length(l) >= 197 AS p_days_supply,
         length(l) >= 200 AS p_indicator,
         length(l) >= 241 AS p_orgi_submit_cont,
         length(l) >= 246 AS p_claim_control_no,
         length(l) >= 286 AS p_card_holder_id
  FROM cut),
parsed AS (
  SELECT file_name, line_num, record_id, sequence_no, responsecode, adj_deletioncode, date_of_service, pres_serviceref_no, fill_number, service_providerId_qual, service_provider_id, alter_service_provid_qual, alter_service_provid_id, prescriberId_qual, prescriber_id, product_service_id, qty_dispensed, days_supply, indicator, orgi_submit_cont, claim_control_no, card_holder_id, len < 305 OR (p_record_id AND record_id IS NULL) OR (p_sequence_no AND sequence_no IS NULL) OR (p_responsecode AND responsecode IS NULL) OR (p_adj_deletioncode AND adj_deletioncode IS NULL) OR (p_date_of_service AND date_of_service IS NULL) OR (p_pres_serviceref_no AND pres_serviceref_no IS NULL) OR (p_fill_number AND fill_number IS NULL) OR (p_service_providerId_qual AND service_providerId_qual IS NULL) OR (p_service_provider_id AND service_provider_id IS NULL) OR (p_alter_service_provid_qual AND alter_service_provid_qual IS NULL) OR (p_alter_service_provid_id AND alter_service_provid_id IS NULL) OR (p_prescriberId_qual AND prescriberId_qual IS NULL) OR (p_prescriber_id AND prescriber_id IS NULL) OR (p_product_service_id AND product_service_id IS NULL) OR (p_qty_dispensed AND qty_dispensed IS NULL) OR (p_days_supply AND days_supply IS NULL) OR (p_indicator AND indicator IS NULL) OR (p_orgi_submit_cont AND orgi_submit_cont IS NULL) OR (p_claim_control_no AND claim_control_no IS NULL) OR (p_card_holder_id AND card_holder_id IS NULL) AS malformed FROM typed),
ranked AS (
  SELECT *,
         CASE WHEN claim_control_no = '' THEN 1
              ELSE row_number() OVER (PARTITION BY claim_control_no ORDER BY file_name, line_num) END AS rn
  FROM parsed WHERE NOT malformed)
SELECT file_name, line_num, record_id, sequence_no, responsecode, adj_deletioncode, date_of_service, pres_serviceref_no, fill_number, service_providerId_qual, service_provider_id, alter_service_provid_qual, alter_service_provid_id, prescriberId_qual, prescriber_id, product_service_id, qty_dispensed, days_supply, indicator, orgi_submit_cont, claim_control_no, card_holder_id
FROM ranked
WHERE rn = 1 AND NOT (coalesce(regexp_matches(CAST(record_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(sequence_no AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(responsecode AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(adj_deletioncode AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(date_of_service AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(pres_serviceref_no AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(fill_number AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(service_providerId_qual AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(service_provider_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(alter_service_provid_qual AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(alter_service_provid_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(prescriberId_qual AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(prescriber_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(product_service_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(qty_dispensed AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(days_supply AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(indicator AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(orgi_submit_cont AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(claim_control_no AS VARCHAR), '[^A-Za-z0-9 .-]'), false)
         OR coalesce(regexp_matches(CAST(card_holder_id AS VARCHAR), '[^A-Za-z0-9 .-]'), false))
