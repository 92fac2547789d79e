SELECT * FROM flagged_payments_type_only WHERE amount_paid = 0
