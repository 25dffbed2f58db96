SELECT *, strftime(_created + INTERVAL 7 HOUR, '%Y-%m') AS month FROM balance_adjustments
