SELECT binance_symbol AS symbol, name AS coin_name, rank AS market_cap_rank, image_url,
       coalesce(rank <= 5, false) AS is_top_5
FROM target_coins
