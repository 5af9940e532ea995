SELECT signup_id,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER in_order AS customer_id,
       customer_name,
       split_part(customer_name, ' ', 1) || split_part(customer_name, ' ', 2)
           || ((SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER in_order)
           || '@mail.example' AS email,
       address, age, gender,
       TRY_CAST(regexp_extract(account_created, '^\d{4}-\d\d-\d\d$') AS DATE) AS account_created
FROM (SELECT DISTINCT * FROM customer_signups) WHERE contains(customer_name, ' ')
WINDOW in_order AS (ORDER BY signup_id)
