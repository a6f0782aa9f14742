FROM {{sales_landing}}
