WITH complete AS (
    SELECT * FROM ticks WHERE price IS NOT NULL AND quantity IS NOT NULL
), trades AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY ts, symbol, price, quantity) = 1
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts) AS open_time,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(quantity) AS volume,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 3599999 MILLISECOND AS close_time
FROM trades
GROUP BY symbol, time_bucket(INTERVAL 1 HOUR, ts)
