SELECT * FROM (VALUES
  (1, 'RecordOperation', (SELECT count(*) FROM bank_detail WHERE record_operation IS NULL)),
  (2, 'OrganizationCode', (SELECT count(*) FROM bank_detail WHERE org_cd IS NULL)),
  (3, 'PayeeID', (SELECT count(*) FROM bank_detail WHERE payee_id IS NULL)),
  (4, 'OrganizationIdentifier', (SELECT count(*) FROM bank_detail WHERE org_id IS NULL)),
  (5, 'OrganizationName', (SELECT count(*) FROM bank_detail WHERE org_name IS NULL)),
  (6, 'OrganizationLegalName', (SELECT count(*) FROM bank_detail WHERE org_legal_name IS NULL)),
  (7, 'EffectiveStartDate', (SELECT count(*) FROM bank_detail WHERE eff_dt IS NULL))
) AS t(position, column_name, null_count)
