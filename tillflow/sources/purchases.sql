-- Stored purchases with their value.
SELECT *, price::DECIMAL(38,2) * quantity AS amount FROM shop_transactions
