-- Every calendar day of each location's reporting span, gaps filled linearly.
WITH rep AS (
    SELECT location, date, max(total_vaccinations) AS total_vaccinations
    FROM vaccinations GROUP BY location, date HAVING max(total_vaccinations) IS NOT NULL
), nxt AS (
    SELECT location, date AS a, total_vaccinations AS ta,
           lead(date) OVER (PARTITION BY location ORDER BY date) AS b,
           lead(total_vaccinations) OVER (PARTITION BY location ORDER BY date) AS tb
    FROM rep
), filled AS (
    SELECT location, d::DATE AS date,
           CASE WHEN d::DATE = a THEN ta::DOUBLE
                ELSE ta::DOUBLE + (tb - ta)::DOUBLE * (d::DATE - a) / (b - a) END AS total_vaccinations,
           d::DATE = a AS reported
    FROM nxt, generate_series(a::TIMESTAMP, coalesce(b - 1, a)::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
)
SELECT location, date, total_vaccinations, reported FROM filled
