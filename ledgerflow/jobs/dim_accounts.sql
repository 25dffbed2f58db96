SELECT id, email, payment_type, is_test FROM accounts
