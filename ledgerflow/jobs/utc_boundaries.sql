SELECT id,
       date_trunc('month', _updated + INTERVAL 7 HOUR) - INTERVAL 7 HOUR AS month_start_utc,
       date_trunc('day', _updated) - INTERVAL 31 HOUR AS lookback_cursor
FROM balance_adjustments
