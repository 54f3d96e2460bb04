SELECT file_name, line_num, payee_id FROM payment_feedback WHERE payee_id IN (SELECT payee_id FROM bank_detail)
