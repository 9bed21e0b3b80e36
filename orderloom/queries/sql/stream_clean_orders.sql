SELECT DISTINCT * EXCLUDE (message_id, published_at)
FROM order_feed
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(price) OR isnan(item_total) OR isnan(total_amount))
