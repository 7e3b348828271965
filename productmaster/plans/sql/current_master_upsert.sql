-- Current row per market and product: the latest month wins.
WITH clean AS (
  SELECT DISTINCT
    row_ord,
    market,
    feed_month,
    received_at,
    CASE WHEN partnum IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE partnum END AS partnum,
    CASE WHEN ptitle IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ptitle END AS ptitle,
    qtyamount,
    volumeprice,
    CASE WHEN curr IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE curr END AS curr,
    CASE WHEN units IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE units END AS units,
    CASE WHEN level2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE level2 END AS level2,
    CASE WHEN level3 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE level3 END AS level3,
    CASE WHEN level4 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE level4 END AS level4,
    CASE WHEN unspsccode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unspsccode END AS unspsccode,
    CASE WHEN eclass IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eclass END AS eclass,
    CASE WHEN productimage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE productimage END AS productimage,
    CASE WHEN pagelink IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE pagelink END AS pagelink,
    productweight,
    CASE WHEN keywords IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE keywords END AS keywords
  FROM catalog_feed
),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY market, feed_month, partnum ORDER BY row_ord) AS rn
    FROM clean WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
  ) WHERE rn = 1
),
gid AS (
  SELECT market, feed_month, level2, first_row_ord,
         CAST(200 + row_number() OVER (PARTITION BY market, feed_month ORDER BY first_row_ord) AS INTEGER) AS group_id
  FROM (SELECT market, feed_month, level2, min(row_ord) AS first_row_ord FROM clean GROUP BY ALL)
),
trade AS (
  SELECT row_ord,
    CASE WHEN item_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE item_number END AS item_number,
    CASE WHEN commodity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commodity END AS commodity,
    CASE WHEN eccn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eccn END AS eccn,
    updated_at
  FROM trade_master WHERE item_number IS DISTINCT FROM 'Item Number'
),
first_trade AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY row_ord) AS rn FROM trade
  ) WHERE rn = 1
),
lookup AS (
  SELECT b.market, b.feed_month, b.partnum AS item_id, g.group_id, t.eccn, t.commodity, t.row_ord IS NOT NULL AS matched
  FROM base b
  LEFT JOIN gid g ON b.market = g.market AND b.feed_month = g.feed_month AND b.level2 IS NOT DISTINCT FROM g.level2
  LEFT JOIN first_trade t ON b.partnum IS NOT DISTINCT FROM t.item_number
),
lv AS (SELECT market, feed_month, group_id, eccn, commodity, 1 AS n FROM lookup),
eccn_mode AS (
  SELECT market, feed_month, group_id, eccn AS mode_value FROM (
    SELECT market, feed_month, group_id, eccn, row_number() OVER (PARTITION BY market, feed_month, group_id ORDER BY votes DESC, eccn) AS r
    FROM (SELECT market, feed_month, group_id, eccn, sum(n) AS votes FROM lv WHERE eccn IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
comm_mode AS (
  SELECT market, feed_month, group_id, commodity AS mode_value FROM (
    SELECT market, feed_month, group_id, commodity, row_number() OVER (PARTITION BY market, feed_month, group_id ORDER BY votes DESC, commodity) AS r
    FROM (SELECT market, feed_month, group_id, commodity, sum(n) AS votes FROM lv WHERE commodity IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
imputed AS (
SELECT l.market, l.feed_month, l.item_id, l.group_id,
       coalesce(l.eccn, e.mode_value) AS eccn, coalesce(l.commodity, c.mode_value) AS commodity,
       l.eccn IS NULL AND e.mode_value IS NOT NULL AS eccn_imputed,
       l.commodity IS NULL AND c.mode_value IS NOT NULL AS commodity_imputed
FROM lookup l
LEFT JOIN eccn_mode e ON l.market = e.market AND l.feed_month = e.feed_month AND l.group_id IS NOT DISTINCT FROM e.group_id
LEFT JOIN comm_mode c ON l.market = c.market AND l.feed_month = c.feed_month AND l.group_id IS NOT DISTINCT FROM c.group_id

),
master AS (
  SELECT b.market, b.feed_month, b.partnum AS item_id, round_even(b.volumeprice * 100, 0) / 100 AS price,
         CASE upper(b.units) WHEN 'EACH' THEN 'C62' WHEN 'METER' THEN 'MTR' ELSE upper(b.units) END AS order_unit,
         b.eclass AS eclass5_1, i.eccn
  FROM base b JOIN imputed i ON i.market = b.market AND i.feed_month = b.feed_month AND i.item_id IS NOT DISTINCT FROM b.partnum
)
SELECT market, item_id, max(feed_month) AS last_month, min(feed_month) AS first_month,
       CAST(count(DISTINCT feed_month) AS INTEGER) AS months_seen,
       list(price ORDER BY feed_month DESC)[1] AS price, list(order_unit ORDER BY feed_month DESC)[1] AS order_unit,
       list(eccn ORDER BY feed_month DESC)[1] AS eccn, list(eclass5_1 ORDER BY feed_month DESC)[1] AS eclass5_1
FROM master GROUP BY market, item_id
