WITH
-- include lookup_keys
SELECT l.*, coalesce(o.order_rows, 0) AS order_rows, coalesce(o.order_rows, 0) * (lookup_rows - 1) AS extra_rows,
    coalesce(amount, 0) * (lookup_rows - 1) AS extra_amount
FROM listed l LEFT JOIN ordered o ON o.lookup_name = l.lookup_name AND o.key_value IS NOT DISTINCT FROM l.key_value
WHERE lookup_rows > 1
