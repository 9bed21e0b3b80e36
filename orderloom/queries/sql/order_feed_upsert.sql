WITH
held AS (SELECT 'eu_orders' AS source, * FROM eu_orders UNION ALL SELECT 'us_orders', * FROM us_orders)
, winners AS (
    SELECT * EXCLUDE (message_id, published_at, ordered_at), timezone('UTC', ordered_at)::DATE AS order_date
    FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, order_id ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT *, 'unchanged' AS action FROM held ANTI JOIN winners USING (source, order_id)
UNION ALL BY NAME SELECT *, 'updated' AS action FROM winners SEMI JOIN held USING (source, order_id)
UNION ALL BY NAME SELECT *, 'inserted' AS action FROM winners ANTI JOIN held USING (source, order_id)
