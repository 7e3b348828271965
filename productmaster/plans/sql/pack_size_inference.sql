-- Items per pack and content unit from each base-row title.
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
t AS (
  SELECT market, feed_month, partnum AS item_id, ptitle,
         CASE upper(units) WHEN 'EACH' THEN 'C62' WHEN 'METER' THEN 'MTR' ELSE upper(units) END AS order_unit,
         coalesce(regexp_matches(ptitle, '(?i)\bpack(?:age)?[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+of[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(\d+)'), false) AS m1,
         coalesce(regexp_matches(ptitle, '(?i)\b(\d+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]*pack(?:s|ets?|ages?)?\b'), false) AS m2
  FROM base
)
SELECT market, feed_month, item_id,
       coalesce(TRY_CAST(CASE WHEN m1 THEN regexp_extract(ptitle, '(?i)\bpack(?:age)?[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+of[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(\d+)', 1)
                              WHEN m2 THEN regexp_extract(ptitle, '(?i)\b(\d+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]*pack(?:s|ets?|ages?)?\b', 1) END AS INTEGER), 1) AS pack_qty,
       CASE WHEN coalesce(regexp_matches(ptitle, '(?i)\bpair\b'), false) THEN 'PR'
            WHEN m1 OR m2 THEN 'PK' ELSE order_unit END AS content_unit
FROM t
