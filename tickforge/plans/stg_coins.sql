SELECT coin_id, name AS coin_name, binance_symbol AS symbol, rank AS market_cap_rank, image_url
FROM target_coins
