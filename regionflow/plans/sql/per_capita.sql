-- Doses per 100 people per state (exact text) and date.
WITH feed AS (
    SELECT DISTINCT * FROM state_vaccine_feed
), f AS (
    SELECT state AS state,
           CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(updated_on, '%d/%m/%Y')::DATE END AS date, * EXCLUDE (state)
    FROM feed
), codes AS (
    SELECT province_state AS state, population FROM place_codes
    WHERE country_region = (
        SELECT c.country_region FROM (SELECT DISTINCT state FROM state_vaccine_feed) s
        JOIN place_codes c ON c.province_state = s.state
        GROUP BY c.country_region ORDER BY count(*) DESC, c.country_region LIMIT 1)
)
, doses AS (
    SELECT state, date, sum(CASE WHEN total_doses_administered = floor(total_doses_administered) THEN total_doses_administered::BIGINT END)::BIGINT AS doses FROM f GROUP BY state, date
)
SELECT d.state, d.date, d.doses, c.population,
       CASE WHEN c.population = 0 THEN NULL ELSE 100.0 * d.doses::DOUBLE / c.population::DOUBLE END
           AS doses_per_hundred
FROM doses d LEFT JOIN codes c USING (state)
