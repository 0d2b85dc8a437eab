SELECT hash_key(channel) AS channel, product FROM product_channels
