-- Seven-day mean of new doses per million people, per state; doses spread evenly between reported dates.
WITH country AS (
    SELECT country_region FROM place_codes
    WHERE province_state IN (SELECT trim(state) FROM state_vaccine_feed)
    GROUP BY country_region ORDER BY count(DISTINCT province_state) DESC, country_region LIMIT 1
), totals AS (
    SELECT trim(state) AS state, district, strptime(updated_on, '%d/%m/%Y')::DATE AS date,
           max(total_doses_administered) AS total
    FROM state_vaccine_feed GROUP BY ALL HAVING total IS NOT NULL
), spans AS (
    SELECT state, date, lag(date) OVER w AS since, total - lag(total) OVER w AS change
    FROM totals WINDOW w AS (PARTITION BY state, district ORDER BY date)
), days AS (
    SELECT state, unnest(generate_series(since + INTERVAL 1 DAY, date, INTERVAL 1 DAY))::DATE AS day,
           change / (date - since) AS change
    FROM spans WHERE since IS NOT NULL
), new AS (
    SELECT state, day AS date, sum(change) AS new_doses FROM days GROUP BY ALL
), smoothed AS (
    SELECT *, avg(new_doses) OVER (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS daily_doses
    FROM new
)
SELECT s.*, p.population, 1000000 * daily_doses / nullif(p.population, 0) AS daily_doses_per_million
FROM smoothed s LEFT JOIN place_codes p
    ON p.province_state = s.state AND p.country_region = (SELECT country_region FROM country)
