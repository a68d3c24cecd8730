-- Reported days whose total is below the previous reported day's.
WITH rep AS (
    SELECT location, date, max(total_vaccinations) AS total_vaccinations
    FROM vaccinations GROUP BY location, date HAVING max(total_vaccinations) IS NOT NULL
), prev AS (
    SELECT location, date, total_vaccinations,
           lag(date) OVER (PARTITION BY location ORDER BY date) AS previous_date,
           lag(total_vaccinations) OVER (PARTITION BY location ORDER BY date) AS previous_total
    FROM rep
)
SELECT *, previous_total - total_vaccinations AS "drop" FROM prev WHERE total_vaccinations < previous_total
