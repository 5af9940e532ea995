-- Each account is linked to the lowest one with the same details. The ids of accounts that have no lower such
-- account then spread along the links.
WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(customer_name, ' ')), '') AS name, nullif(lower(trim(address, ' ')), '') AS address
    FROM (${first_customers})
), to_lowest AS (
    SELECT customer_id AS here, min(customer_id) OVER (PARTITION BY email) AS there
    FROM accounts WHERE email IS NOT NULL
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name, address)
    FROM accounts WHERE name IS NOT NULL AND address IS NOT NULL
), links AS (
    SELECT here, there FROM to_lowest UNION SELECT there, here FROM to_lowest
), reached AS (
    SELECT customer_id, customer_id AS origin FROM accounts
    WHERE customer_id NOT IN (SELECT here FROM to_lowest WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id
)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS account_count
FROM reached
GROUP BY customer_id
