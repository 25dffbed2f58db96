SELECT id, _created + INTERVAL 7 HOUR AS created_at,
       strftime(_created + INTERVAL 7 HOUR, '%Y-%m-%d') AS date_id,
       strftime(_created + INTERVAL 7 HOUR, '%Y-%m') AS month
FROM balance_adjustments
