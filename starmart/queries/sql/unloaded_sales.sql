-- The validated raw sales beyond the watermark.
FROM {{sales_validation}} WHERE insert_date > {{sales_watermark}}
