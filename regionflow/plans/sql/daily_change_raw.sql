-- Change of the reported total from the previous calendar day, when that day is reported.
WITH rep AS (
    SELECT location, date, max(total_vaccinations) AS total_vaccinations
    FROM vaccinations GROUP BY location, date HAVING max(total_vaccinations) IS NOT NULL
)
SELECT r.location, r.date, r.total_vaccinations,
       r.total_vaccinations - p.total_vaccinations AS daily_vaccinations_raw
FROM rep r LEFT JOIN rep p ON p.location = r.location AND p.date = r.date - 1
