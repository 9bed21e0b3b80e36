WITH
-- include lookup_keys
, spellings AS (
    SELECT DISTINCT key_value,
        lower(nfc_normalize(regexp_replace(key_value, '^[\s\pZ]+|[\s\pZ]+$|[\x00-\x08\p{Cf}]', '', 'g'))) AS loose
    FROM (SELECT key_value FROM ordered UNION ALL SELECT key_value FROM listed)
)
SELECT lookup_name, o.key_value, min(l.key_value) AS listed_key, count(*) AS candidates, order_rows, amount
FROM (SELECT * FROM ordered ANTI JOIN listed USING (lookup_name, key_value) JOIN spellings USING (key_value)) o
JOIN (SELECT * FROM listed JOIN spellings USING (key_value)) l USING (lookup_name, loose)
GROUP BY lookup_name, o.key_value, order_rows, amount
