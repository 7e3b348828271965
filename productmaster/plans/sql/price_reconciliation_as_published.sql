-- Published prices against the last price the shop had shown by the end of the feed's month.
WITH base AS (
  SELECT market, feed_month, item_id, arg_min(price, row_ord) AS price FROM (
    SELECT market, feed_month, row_ord, [round_even(volumeprice * 100, 0) / 100] AS price,
           CASE WHEN partnum IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE partnum END AS item_id
    FROM catalog_feed WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
  ) GROUP BY ALL
),
known AS (
  SELECT b.*, (
    SELECT max(struct_pack(at := epoch_us(observed_at), price := observed_price)) FROM shop_prices s
    WHERE s.item_id = b.item_id AND s.market = b.market AND s.observed_price IS NOT NULL
      AND epoch_us(s.observed_at) < epoch_us(CAST(b.feed_month + INTERVAL 1 MONTH AS TIMESTAMP))
  ) AS seen
  FROM base b
)
SELECT market, feed_month, item_id, price[1] AS price, seen.price AS observed_price,
       CAST((epoch_us(CAST(feed_month + INTERVAL 1 MONTH AS TIMESTAMP)) - seen.at) // 86400000000 AS INTEGER) AS days_old,
       CASE WHEN price[1] IS NULL OR seen.price IS NULL THEN 'missing'
            WHEN abs(seen.price - price[1]) <= 0.01 + 1e-9 THEN 'match' ELSE 'mismatch' END AS status
FROM known
