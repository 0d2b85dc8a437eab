SELECT hash_key(value) AS id, translate(value, '''"', '') AS name
FROM loaded_keys WHERE table_name = 'channel_dim'
