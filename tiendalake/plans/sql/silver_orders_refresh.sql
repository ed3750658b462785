-- landing: a=2025-04-30, b=2025-06-16
-- uses: silver_orders@a, silver_orders@b
SELECT * FROM silver_orders@a WHERE periodo < '202504'
UNION ALL
SELECT * FROM silver_orders@b WHERE periodo >= '202504'
