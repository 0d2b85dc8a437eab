SELECT hash_key(value) AS id, translate(value, '''"', '') AS acronym
FROM loaded_keys WHERE table_name = 'currency_dim'
