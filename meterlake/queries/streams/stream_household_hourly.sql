SELECT * FROM {{household_metric_hourly}}
