-- Share of each state's population with a first and second dose, latest feed date.
WITH feed AS (
    SELECT DISTINCT * FROM state_vaccine_feed
), f AS (
    SELECT trim(state) AS state,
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
, latest AS (SELECT state, max(date) AS date FROM f GROUP BY state),
s AS (
    SELECT f.state, f.date, sum(CASE WHEN first_dose_administered = floor(first_dose_administered) THEN first_dose_administered::BIGINT END)::BIGINT AS first,
           sum(CASE WHEN second_dose_administered = floor(second_dose_administered) THEN second_dose_administered::BIGINT END)::BIGINT AS second
    FROM f JOIN latest l ON l.state = f.state AND l.date IS NOT DISTINCT FROM f.date
    GROUP BY f.state, f.date
)
SELECT s.state, s.date, s.first, s.second, c.population,
       CASE WHEN c.population = 0 THEN NULL ELSE 100.0 * s.first::DOUBLE / c.population::DOUBLE END AS pct_first,
       CASE WHEN c.population = 0 THEN NULL ELSE 100.0 * s.second::DOUBLE / c.population::DOUBLE END AS pct_second
FROM s JOIN codes c USING (state)
