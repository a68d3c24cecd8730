-- Rows loaded per vaccination feed.
SELECT 'vaccinations' AS feed, count(*)::BIGINT AS rows FROM vaccinations
UNION ALL SELECT 'doses_by_vaccine', count(*)::BIGINT FROM doses_by_vaccine
UNION ALL SELECT 'doses_by_age', count(*)::BIGINT FROM doses_by_age
