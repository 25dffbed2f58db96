SELECT id, method, notes FROM payments
