SELECT file_name, line_num, payee_id FROM payment_feedback WHERE NOT coalesce(payee_id IN (SELECT payee_id FROM bank_detail WHERE payee_id IS NOT NULL), false)
