-- Feed states (exact text) without a code row of the focus country.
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
SELECT state, count(*)::BIGINT AS rows FROM state_vaccine_feed
WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM codes)
GROUP BY state
