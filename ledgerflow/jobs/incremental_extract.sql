SELECT * FROM balance_adjustments WHERE _updated >= TIMESTAMP '2024-07-01 00:00:00'
