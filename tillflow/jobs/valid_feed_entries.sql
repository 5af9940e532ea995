-- Feed entries with a usable price and rating, each once, in the catalogue's precision.
SELECT DISTINCT feed_id, product_id, product_name, category, round_even(price, 2)::DECIMAL(12,2) AS price, supplier,
       round_even(rating, 1)::DECIMAL(2,1) AS rating
FROM product_feed f WHERE f.price > 0 AND (f.rating IS NULL OR f.rating BETWEEN 1 AND 5)
