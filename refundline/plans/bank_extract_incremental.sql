WITH b AS (
  SELECT coalesce(max(insert_ts) + INTERVAL 5 MINUTE, TIMESTAMP '1900-01-01 00:00:00') AS bookmark_ts
  FROM file_manifest WHERE claim_file_type_cd = '006')
SELECT bank_file_dtl_id, record_operation AS RecordOperation, org_cd AS OrganizationCode, payee_id AS PayeeID, org_id AS OrganizationIdentifier, org_name AS OrganizationName, org_legal_name AS OrganizationLegalName, org_tin AS OrganizationTIN, org_tin_type AS OrganizationTINType, profit_nonprofit AS ProfitNonprofit, org_npi AS OrganizationNPI, pymt_mode AS PaymentMode, routing_num AS RoutingTransitNumber, account_num AS AccountNumber, account_type AS AccountType, eff_dt AS EffectiveStartDate, end_dt AS EffectiveEndDate, address_cd AS AddressCode, address_line1 AS AddressLine1, address_line2 AS AddressLine2, city_name AS CityName, state_cd AS State, postal_cd AS PostalCode, contact_cd AS ContactCode, contact_first_name AS ContactFirstName, contact_last_name AS ContactLastName, contact_title AS ContactTitle, contact_phone AS ContactPhone, contact_fax AS ContactFax, contact_other_phone AS ContactOtherPhone, contact_email AS ContactEmail, refresh_ts
FROM bank_detail, b WHERE refresh_ts > b.bookmark_ts
