-- Period label and version tag per feed.
WITH cur AS (
  SELECT market, feed_month,
         CASE WHEN bool_or(curr = 'Dollar') THEN 'USD' WHEN bool_or(curr = 'Euro') THEN 'EUR'
              WHEN bool_or(curr = 'GBPound') THEN 'GBP' ELSE 'SEK' END AS currency
  FROM catalog_feed GROUP BY ALL
)
SELECT market, feed_month, CAST(year(feed_month) AS INTEGER) AS year, CAST(month(feed_month) AS INTEGER) AS month, currency,
       upper(strftime(feed_month, '%b')) || ' ' || strftime(feed_month, '%Y') AS period,
       strftime(feed_month, '%Y') || currency || '-' || upper(strftime(feed_month, '%b')) AS version_tag
FROM cur
