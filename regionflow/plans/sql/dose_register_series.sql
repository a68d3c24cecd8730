WITH doses AS (
    SELECT DISTINCT ON (dose_id) * FROM dose_records
), days AS (
    SELECT location, unnest(generate_series(min(administered_on), max(administered_on), INTERVAL 1 DAY))::DATE AS date
    FROM doses GROUP BY location
), people AS (
    SELECT y.location, y.date, d.person_id, count(*) AS n, max(d.doses_required) AS required
    FROM days y JOIN doses d ON d.location IS NOT DISTINCT FROM y.location AND d.administered_on <= y.date
    GROUP BY ALL
)
SELECT location, date, sum(n)::BIGINT AS total_vaccinations, count(*) AS people_vaccinated,
       count(*) FILTER (WHERE n >= required) AS people_fully_vaccinated
FROM people GROUP BY location, date
