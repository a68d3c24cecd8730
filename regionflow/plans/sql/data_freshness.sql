-- Days each location lags the newest report, and whether its metadata date agrees.
WITH last AS (
    SELECT location, max(date) AS last_reported FROM vaccinations
    WHERE total_vaccinations IS NOT NULL GROUP BY location
), newest AS (SELECT max(date) AS n FROM vaccinations WHERE total_vaccinations IS NOT NULL),
locs AS (
    SELECT location,
           coalesce(CASE WHEN regexp_full_match(last_observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(last_observation_date, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_full_match(last_observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(last_observation_date, '%d/%m/%Y')::DATE END) AS last_observation_date
    FROM vaccine_locations
)
SELECT l.location, t.last_reported, l.last_observation_date,
       (n - t.last_reported)::INTEGER AS days_behind,
       l.last_observation_date = t.last_reported AS agrees
FROM locs l LEFT JOIN last t USING (location), newest
