WITH days AS (
    SELECT location, min(iso_code) AS iso_code,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM vaccinations GROUP BY location
), reported AS (
    SELECT location, date, max(total_vaccinations) AS total, max(people_vaccinated) AS people,
           max(people_fully_vaccinated) AS fully
    FROM vaccinations GROUP BY location, date
), spans AS (
    SELECT location, date AS until, lag(date) OVER w AS since, (total - lag(total) OVER w) AS change
    FROM reported WHERE total IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY date)
), changes AS (
    SELECT d.location, d.date, s.change::DOUBLE / (s.until - s.since) AS change
    FROM days d JOIN spans s ON s.location = d.location AND d.date > s.since AND d.date <= s.until
), smoothed AS (
    SELECT location, date,
           avg(change) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS daily
    FROM changes
), population AS (
    SELECT location, arg_max(population, (date, population)) AS population
    FROM merged_feed WHERE population IS NOT NULL GROUP BY location
)
SELECT d.location, d.iso_code, d.date, r.total AS total_vaccinations, r.people AS people_vaccinated,
       r.fully AS people_fully_vaccinated, r.total - b.total AS daily_vaccinations_raw, m.daily AS daily_vaccinations,
       100.0 * r.total / nullif(p.population, 0) AS total_vaccinations_per_hundred,
       100.0 * r.people / nullif(p.population, 0) AS people_vaccinated_per_hundred,
       100.0 * r.fully / nullif(p.population, 0) AS people_fully_vaccinated_per_hundred,
       1000000.0 * m.daily / nullif(p.population, 0) AS daily_vaccinations_per_million
FROM days d
LEFT JOIN reported r ON r.location = d.location AND r.date = d.date
LEFT JOIN reported b ON b.location = d.location AND b.date = d.date - 1
LEFT JOIN smoothed m ON m.location = d.location AND m.date = d.date
LEFT JOIN population p ON p.location = d.location
