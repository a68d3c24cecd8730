-- Doses per vaccine summed over each location's latest report of it.
WITH latest AS (
    SELECT location, vaccine, date, total_vaccinations FROM (
        SELECT *, row_number() OVER (PARTITION BY location, vaccine
                                     ORDER BY date DESC, total_vaccinations DESC) AS rn
        FROM doses_by_vaccine WHERE total_vaccinations IS NOT NULL) t
    WHERE rn = 1
)
SELECT vaccine, count(*)::BIGINT AS locations, sum(total_vaccinations)::BIGINT AS total_vaccinations
FROM latest GROUP BY vaccine
