SELECT account_id, id, service_type, status, billing_cycle, is_trial, billing_version,
       _created AS created_at, _updated AS updated_at
FROM invoices WHERE status IN ('open', 'paid')
