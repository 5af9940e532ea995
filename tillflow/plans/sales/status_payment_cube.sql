SELECT ['both', 'status', 'payment', 'total'][grouping(status, payment_method) + 1] AS grain,
       status, payment_method, count(*) AS transaction_count, coalesce(sum(amount), 0) AS amount
FROM (${purchases})
GROUP BY CUBE (status, payment_method)
HAVING count(*) > 0
