-- Cumulative totals per continent and day; each location counts with its newest figure so far.
WITH feed AS (
    SELECT continent, location, date, max(total_cases) AS c, max(total_deaths) AS d,
           max(total_vaccinations) AS v, max(people_fully_vaccinated) AS f
    FROM merged_feed WHERE continent IS NOT NULL GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM feed
), filled AS (
    SELECT continent, days.date, last_value(c IGNORE NULLS) OVER w AS c, last_value(d IGNORE NULLS) OVER w AS d,
           last_value(v IGNORE NULLS) OVER w AS v, last_value(f IGNORE NULLS) OVER w AS f
    FROM (SELECT DISTINCT continent, location FROM feed) CROSS JOIN days LEFT JOIN feed USING (continent, location, date)
    WINDOW w AS (PARTITION BY continent, location ORDER BY days.date)
)
SELECT continent, date, sum(c)::BIGINT AS total_cases, sum(d)::BIGINT AS total_deaths,
       sum(v)::BIGINT AS total_vaccinations, sum(f)::BIGINT AS people_fully_vaccinated
FROM filled GROUP BY GROUPING SETS ((continent, date), (date))
