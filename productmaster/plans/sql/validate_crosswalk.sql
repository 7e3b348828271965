-- Crosswalk problems: repeated keys, header lines, malformed codes.
WITH bad AS (
  SELECT eclass5_1, count(*) FILTER (WHERE eclass5_1 = 'ECLASS5_1') AS header_rows,
         count(*) FILTER (WHERE eclass5_1 IS DISTINCT FROM 'ECLASS5_1' AND (
           NOT regexp_full_match(eclass5_1, '[0-9]{8}')
           OR (eclass6_0 IS NOT NULL AND NOT regexp_full_match(eclass6_0, '[0-9]{8}'))
           OR (eclass6_2 IS NOT NULL AND NOT regexp_full_match(eclass6_2, '[0-9]{8}'))
           OR (eclass7_0 IS NOT NULL AND NOT regexp_full_match(eclass7_0, '[0-9]{8}'))
           OR (eclass7_1 IS NOT NULL AND NOT regexp_full_match(eclass7_1, '[0-9]{8}'))
           OR (eclass10_0_1 IS NOT NULL AND NOT regexp_full_match(eclass10_0_1, '[0-9]{8}'))
           OR (eclass10_1 IS NOT NULL AND NOT regexp_full_match(eclass10_1, '[0-9]{8}')))) AS bad_rows,
         count(*) AS n
  FROM eclass_crosswalk GROUP BY ALL
)
SELECT eclass5_1, 'duplicate_key' AS problem, CAST(n AS INTEGER) AS rows FROM bad WHERE n >= 2
UNION ALL SELECT eclass5_1, 'header_row', CAST(header_rows AS INTEGER) FROM bad WHERE header_rows > 0
UNION ALL SELECT eclass5_1, 'bad_code', CAST(bad_rows AS INTEGER) FROM bad WHERE bad_rows > 0
