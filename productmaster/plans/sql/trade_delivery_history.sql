-- Validity periods of each item's trade codes, from the sheets as delivered.
WITH headers AS (
    SELECT
        delivery_id,
        line_id AS header_line,
        list_position(cells, 'Item Number') AS item_at,
        list_position(cells, 'Commodity') AS commodity_at,
        list_position(cells, 'ECCN ') AS eccn_at
    FROM trade_deliveries
    WHERE list_contains(cells, 'Item Number') AND list_contains(cells, 'Commodity') AND list_contains(cells, 'ECCN ')
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) = 1
),
tokens AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
),
cleaned AS (
    SELECT
        line_id,
        delivered_at,
        CASE WHEN NOT list_contains(missing, cells[item_at]) THEN cells[item_at] END AS item_number,
        CASE WHEN NOT list_contains(missing, cells[commodity_at]) THEN cells[commodity_at] END AS commodity,
        CASE WHEN NOT list_contains(missing, cells[eccn_at]) THEN cells[eccn_at] END AS eccn
    FROM trade_deliveries JOIN headers USING (delivery_id), tokens
    WHERE line_id > header_line
),
counted AS (
    SELECT *
    FROM cleaned
    WHERE item_number <> 'Item Number'
    QUALIFY row_number() OVER (PARTITION BY item_number, delivered_at ORDER BY line_id) = 1
),
starts AS (
    SELECT *
    FROM counted
    WINDOW item AS (PARTITION BY item_number ORDER BY delivered_at)
    QUALIFY row_number() OVER item = 1
        OR commodity IS DISTINCT FROM lag(commodity) OVER item
        OR eccn IS DISTINCT FROM lag(eccn) OVER item
)
SELECT
    item_number,
    delivered_at AS valid_from,
    lead(delivered_at) OVER (PARTITION BY item_number ORDER BY delivered_at) AS valid_to,
    commodity,
    eccn
FROM starts
