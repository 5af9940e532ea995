SELECT category, count(*) AS transaction_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status = 'canceled') AS canceled_count,
       transaction_count - completed_count - pending_count - canceled_count AS other_count,
       completed_count / transaction_count AS completion_rate,
       canceled_count / transaction_count AS cancellation_rate,
       coalesce(sum(amount) FILTER (status = 'canceled'), 0) AS canceled_amount
FROM (${purchases})
GROUP BY category
