-- Doses, people with a dose and fully vaccinated people per location.
WITH recs AS (SELECT DISTINCT ON (dose_id) * FROM dose_records),
per_person AS (
    SELECT location, person_id, count(*) AS n, max(doses_required) AS req
    FROM recs GROUP BY location, person_id
)
SELECT location, sum(n)::BIGINT AS total_doses, count(*)::BIGINT AS people_vaccinated,
       count(*) FILTER (WHERE n >= req)::BIGINT AS people_fully_vaccinated
FROM per_person GROUP BY location
