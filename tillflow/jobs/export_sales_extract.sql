SELECT t.doc_id, transaction_id, date_time, status, country, region, product_id, pname, t.category, t.supplier,
       rating, quantity, amount, customer_id, customer_name, address, age, gender
FROM (${purchases}) t
LEFT JOIN (${first_products}) USING (product_id)
LEFT JOIN (${first_customers}) USING (customer_id)
