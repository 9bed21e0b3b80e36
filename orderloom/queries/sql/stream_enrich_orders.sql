SELECT message_id, source, order_id, timezone('UTC', ordered_at)::DATE AS order_date, country, o.product,
    if(isnan(total_amount), NULL, total_amount) AS total_amount, country_name, category
FROM (SELECT DISTINCT * FROM order_feed) o
LEFT JOIN country_lookup c ON o.country IS NOT DISTINCT FROM c.country_code
LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product
