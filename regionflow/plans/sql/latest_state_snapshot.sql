-- Newest rows per province of the country with the most code rows, joined to codes.
WITH c AS (
    SELECT country_region FROM place_codes GROUP BY country_region
    ORDER BY count(*) DESC, country_region LIMIT 1
), t AS (
    SELECT * FROM case_reports
    WHERE country_region = (SELECT country_region FROM c)
      AND province_state IS NOT NULL AND last_update IS NOT NULL
), l AS (
    SELECT t.* FROM t JOIN (SELECT province_state, max(last_update) AS m FROM t GROUP BY province_state) x
      ON x.province_state = t.province_state AND x.m = t.last_update
)
SELECT l.province_state, l.last_update, l.deaths, l.recovered, l.active, l.confirmed,
       p.code, p.population
FROM l JOIN place_codes p ON p.province_state = l.province_state AND p.country_region = l.country_region
ORDER BY l.province_state
