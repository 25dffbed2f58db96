SELECT a.id AS account_id, a.email,
       (SELECT count(*) FROM crm_customers c WHERE c.email = a.email AND trim(a.email, ' ') != '') AS exact_rows,
       (SELECT count(*) FROM crm_customers c WHERE lower(trim(c.email, ' ')) = lower(trim(a.email, ' ')) AND trim(a.email, ' ') != '') AS matching_rows,
       (SELECT CASE WHEN count(*) = 1 THEN min(c.id) END FROM crm_customers c
        WHERE lower(trim(c.email, ' ')) = lower(trim(a.email, ' ')) AND trim(a.email, ' ') != '') AS customer_id
FROM accounts a
