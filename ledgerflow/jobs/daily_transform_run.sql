-- the daily run returns the revenue report as written
{{report_revenue}}
