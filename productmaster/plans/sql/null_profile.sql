-- Missing values per feed and raw column over distinct rows.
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
)
SELECT * FROM (
SELECT market, feed_month, 'partnum' AS column_name, count(*) FILTER (WHERE partnum IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'ptitle' AS column_name, count(*) FILTER (WHERE ptitle IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'qtyamount' AS column_name, count(*) FILTER (WHERE qtyamount IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'volumeprice' AS column_name, count(*) FILTER (WHERE volumeprice IS NULL OR isnan(volumeprice)) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'curr' AS column_name, count(*) FILTER (WHERE curr IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'units' AS column_name, count(*) FILTER (WHERE units IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'level2' AS column_name, count(*) FILTER (WHERE level2 IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'level3' AS column_name, count(*) FILTER (WHERE level3 IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'level4' AS column_name, count(*) FILTER (WHERE level4 IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'unspsccode' AS column_name, count(*) FILTER (WHERE unspsccode IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'eclass' AS column_name, count(*) FILTER (WHERE eclass IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'productimage' AS column_name, count(*) FILTER (WHERE productimage IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'pagelink' AS column_name, count(*) FILTER (WHERE pagelink IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'productweight' AS column_name, count(*) FILTER (WHERE productweight IS NULL OR isnan(productweight)) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
UNION ALL
SELECT market, feed_month, 'keywords' AS column_name, count(*) FILTER (WHERE keywords IS NULL) AS null_count, count(*) AS rows FROM clean GROUP BY ALL
)
