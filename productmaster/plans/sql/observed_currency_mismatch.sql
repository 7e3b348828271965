-- Shop observations in another currency than their feed's code.
WITH cur AS (
  SELECT market, feed_month,
         CASE WHEN bool_or(curr = 'Dollar') THEN 'USD' WHEN bool_or(curr = 'Euro') THEN 'EUR'
              WHEN bool_or(curr = 'GBPound') THEN 'GBP' ELSE 'SEK' END AS currency
  FROM catalog_feed GROUP BY ALL
),
obs AS (SELECT DISTINCT * FROM shop_prices WHERE currency IS NOT NULL)
SELECT o.item_id, o.market, o.observed_at, o.currency, c.currency AS feed_currency
FROM obs o JOIN cur c ON c.market = o.market AND c.feed_month = CAST(date_trunc('month', o.observed_at) AS DATE)
WHERE o.currency <> c.currency
