-- Countries of the wide series with no exact row in the country lookup.
SELECT country_region, count(*)::BIGINT AS areas FROM confirmed_wide
WHERE country_region NOT IN (SELECT country_name FROM country_flags)
GROUP BY country_region
