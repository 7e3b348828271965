-- Trade rows without repeated header lines, null tokens as nulls.
WITH trade AS (
  SELECT row_ord,
    CASE WHEN item_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE item_number END AS item_number,
    CASE WHEN commodity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commodity END AS commodity,
    CASE WHEN eccn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eccn END AS eccn,
    updated_at
  FROM trade_master WHERE item_number IS DISTINCT FROM 'Item Number'
)
SELECT row_ord, item_number, commodity, eccn, updated_at FROM trade
