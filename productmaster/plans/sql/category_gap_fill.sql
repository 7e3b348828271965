-- Subcategory and UNSPSC gaps filled from the category's mode, then the feed's mode.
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
votes AS (SELECT market, feed_month, level2, level3, unspsccode, count(*) AS n FROM clean GROUP BY ALL),
l3_group AS (
  SELECT market, feed_month, level2, level3 AS mode_value FROM (
    SELECT market, feed_month, level2, level3, row_number() OVER (PARTITION BY market, feed_month, level2 ORDER BY votes DESC, level3) AS r
    FROM (SELECT market, feed_month, level2, level3, sum(n) AS votes FROM votes WHERE level3 IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
l3_feed AS (
  SELECT market, feed_month, level3 AS mode_value FROM (
    SELECT market, feed_month, level3, row_number() OVER (PARTITION BY market, feed_month ORDER BY votes DESC, level3) AS r
    FROM (SELECT market, feed_month, level3, sum(n) AS votes FROM votes WHERE level3 IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
filled_votes AS (
  SELECT v.*, coalesce(v.level3, g.mode_value, f.mode_value) AS filled_level3
  FROM votes v
  LEFT JOIN l3_group g ON v.market = g.market AND v.feed_month = g.feed_month AND v.level2 IS NOT DISTINCT FROM g.level2
  LEFT JOIN l3_feed f ON v.market = f.market AND v.feed_month = f.feed_month
),
u_group AS (
  SELECT market, feed_month, filled_level3, unspsccode AS mode_value FROM (
    SELECT market, feed_month, filled_level3, unspsccode, row_number() OVER (PARTITION BY market, feed_month, filled_level3 ORDER BY votes DESC, unspsccode) AS r
    FROM (SELECT market, feed_month, filled_level3, unspsccode, sum(n) AS votes FROM filled_votes WHERE unspsccode IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
u_feed AS (
  SELECT market, feed_month, unspsccode AS mode_value FROM (
    SELECT market, feed_month, unspsccode, row_number() OVER (PARTITION BY market, feed_month ORDER BY votes DESC, unspsccode) AS r
    FROM (SELECT market, feed_month, unspsccode, sum(n) AS votes FROM votes WHERE unspsccode IS NOT NULL GROUP BY ALL)
  ) WHERE r = 1
),
prod AS (
  SELECT b.market, b.feed_month, b.partnum AS item_id, b.level3 AS stored_level3, b.unspsccode,
         coalesce(b.level3, g.mode_value, f.mode_value) AS level3
  FROM base b
  LEFT JOIN l3_group g ON b.market = g.market AND b.feed_month = g.feed_month AND b.level2 IS NOT DISTINCT FROM g.level2
  LEFT JOIN l3_feed f ON b.market = f.market AND b.feed_month = f.feed_month
)
SELECT p.market, p.feed_month, p.item_id, p.level3,
       coalesce(p.unspsccode, ug.mode_value, uf.mode_value) AS unspsc,
       p.stored_level3 IS NULL AND p.level3 IS NOT NULL AS level3_imputed,
       p.unspsccode IS NULL AND coalesce(ug.mode_value, uf.mode_value) IS NOT NULL AS unspsc_imputed
FROM prod p
LEFT JOIN u_group ug ON p.market = ug.market AND p.feed_month = ug.feed_month AND p.level3 IS NOT DISTINCT FROM ug.filled_level3
LEFT JOIN u_feed uf ON p.market = uf.market AND p.feed_month = uf.feed_month
