WITH flagged AS (SELECT *, coalesce(region IN ('', 'nan'), true) AS region_filled FROM ${strip_text})
SELECT * REPLACE (if(region_filled, 'Unknown', region) AS region)
FROM flagged
