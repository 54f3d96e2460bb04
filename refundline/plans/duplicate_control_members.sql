WITH keyed AS (
  SELECT file_name, line_num, trim(substring(line, 246, 40)) AS claim_control_no
  FROM claim_text WHERE length(line) >= 246),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY claim_control_no) AS group_size FROM keyed WHERE claim_control_no <> '')
SELECT file_name, line_num, claim_control_no, group_size FROM sized WHERE group_size > 1
