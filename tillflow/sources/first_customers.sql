-- The oldest document of each customer id.
SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY doc_id) = 1
