-- Items whose trade rows disagree, with the codes kept.
WITH trade AS (
  SELECT row_ord,
    CASE WHEN item_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE item_number END AS item_number,
    CASE WHEN commodity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commodity END AS commodity,
    CASE WHEN eccn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eccn END AS eccn,
    updated_at
  FROM trade_master WHERE item_number IS DISTINCT FROM 'Item Number'
)
SELECT item_number, CAST(count(*) AS INTEGER) AS rows,
       CAST(count(DISTINCT eccn) AS INTEGER) AS eccn_values, CAST(count(DISTINCT commodity) AS INTEGER) AS commodity_values,
       list(eccn ORDER BY row_ord)[1] AS kept_eccn, list(commodity ORDER BY row_ord)[1] AS kept_commodity
FROM trade WHERE item_number IS NOT NULL GROUP BY ALL
HAVING count(*) >= 2 AND count(DISTINCT coalesce(eccn, chr(1)) || chr(0) || coalesce(commodity, chr(1))) >= 2
