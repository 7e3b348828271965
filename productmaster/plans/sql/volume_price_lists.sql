-- Quantity prices of every product that has a single-unit price, with the quantities each covers.
WITH rows AS (
    SELECT DISTINCT market, feed_month, row_ord, qtyamount, volumeprice, curr,
           CASE WHEN partnum IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                                 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE partnum END AS item_id
    FROM catalog_feed
),
currencies AS (
    SELECT market, feed_month,
           CASE WHEN bool_or(curr = 'Dollar') THEN 'USD' WHEN bool_or(curr = 'Euro') THEN 'EUR'
                WHEN bool_or(curr = 'GBPound') THEN 'GBP' ELSE 'SEK' END AS currency
    FROM catalog_feed GROUP BY market, feed_month
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market, feed_month, item_id, qtyamount ORDER BY row_ord) AS place
    FROM rows WHERE qtyamount >= 1 AND volumeprice IS DISTINCT FROM 0
),
tiers AS (
    SELECT market, feed_month, item_id, qtyamount AS from_qty,
           CAST(lead(qtyamount) OVER product - 1 AS INTEGER) AS to_qty,
           round_even(volumeprice * 100, 0) / 100 AS price,
           min(qtyamount) OVER (PARTITION BY market, feed_month, item_id) AS least
    FROM ranked WHERE place = 1
    WINDOW product AS (PARTITION BY market, feed_month, item_id ORDER BY qtyamount)
)
SELECT market, feed_month, item_id, from_qty, to_qty, price, currency
FROM tiers JOIN currencies USING (market, feed_month)
WHERE least = 1
