SELECT product AS id, stored_title AS title, stored_subtitle AS subtitle,
       translate(coalesce(short_description, ''), '''"', '') AS short_description,
       sale AS discount, rating, customizable, extended_sizing, gift_card, jersey, nba, nfl, sustainable,
       translate(prod_url, '''"', '') AS url, hash_key(label) AS label, category_id AS category
FROM products
