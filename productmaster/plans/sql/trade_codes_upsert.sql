-- Current trade codes per item: the latest update wins.
WITH trade AS (
  SELECT row_ord,
    CASE WHEN item_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE item_number END AS item_number,
    CASE WHEN commodity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commodity END AS commodity,
    CASE WHEN eccn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eccn END AS eccn,
    updated_at
  FROM trade_master WHERE item_number IS DISTINCT FROM 'Item Number'
)
SELECT item_number,
       list(commodity ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, row_ord)[1] AS commodity,
       list(eccn ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, row_ord)[1] AS eccn,
       list(updated_at ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, row_ord)[1] AS updated_at,
       list(row_ord ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, row_ord)[1] AS row_ord,
       CAST(count(*) AS INTEGER) AS versions
FROM trade WHERE item_number IS NOT NULL GROUP BY item_number
