-- Each vaccine's share of the location's latest doses.
WITH latest AS (
    SELECT location, vaccine, date, total_vaccinations FROM (
        SELECT *, row_number() OVER (PARTITION BY location, vaccine
                                     ORDER BY date DESC, total_vaccinations DESC) AS rn
        FROM doses_by_vaccine WHERE total_vaccinations IS NOT NULL) t
    WHERE rn = 1
)
SELECT location, vaccine, date, total_vaccinations,
       CASE WHEN sum(total_vaccinations) OVER (PARTITION BY location) = 0 THEN NULL
            ELSE total_vaccinations::DOUBLE / (sum(total_vaccinations) OVER (PARTITION BY location))::DOUBLE
       END AS share
FROM latest
