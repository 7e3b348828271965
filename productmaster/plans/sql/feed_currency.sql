-- Currency code per feed by priority.

SELECT market, feed_month,
       CASE WHEN bool_or(curr = 'Dollar') THEN 'USD' WHEN bool_or(curr = 'Euro') THEN 'EUR'
            WHEN bool_or(curr = 'GBPound') THEN 'GBP' ELSE 'SEK' END AS currency
FROM catalog_feed GROUP BY ALL
