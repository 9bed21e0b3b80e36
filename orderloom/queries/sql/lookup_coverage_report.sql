WITH
-- include lookup_keys
SELECT *, order_rows / (SELECT count(*) FROM shop_orders) AS share_of_rows
FROM ordered o ANTI JOIN listed l ON o.lookup_name = l.lookup_name AND o.key_value IS NOT DISTINCT FROM l.key_value
