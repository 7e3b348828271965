-- Per feed and target version: kept, changed, retired and unmapped codes.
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
cw AS (SELECT * FROM eclass_crosswalk WHERE eclass5_1 IN (SELECT eclass5_1 FROM eclass_crosswalk GROUP BY 1 HAVING count(*) = 1)),
long AS (
SELECT b.market, b.feed_month, '6.0' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass6_0 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
UNION ALL
SELECT b.market, b.feed_month, '6.2' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass6_2 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
UNION ALL
SELECT b.market, b.feed_month, '7.0' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass7_0 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
UNION ALL
SELECT b.market, b.feed_month, '7.1' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass7_1 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
UNION ALL
SELECT b.market, b.feed_month, '10.0.1' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass10_0_1 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
UNION ALL
SELECT b.market, b.feed_month, '10.1' AS version, b.eclass AS code, c.eclass5_1 IS NOT NULL AS mapped, c.eclass10_1 AS target FROM base b LEFT JOIN cw c ON b.eclass = c.eclass5_1
)
SELECT market, feed_month, version,
       count(*) FILTER (WHERE mapped AND target = code) AS same,
       count(*) FILTER (WHERE mapped AND target IS NOT NULL AND target IS DISTINCT FROM code) AS changed,
       count(*) FILTER (WHERE mapped AND target IS NULL) AS retired,
       count(*) FILTER (WHERE NOT mapped) AS unmapped
FROM long GROUP BY ALL
