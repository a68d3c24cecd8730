-- Daily doses per district from cumulative district totals.
WITH feed AS (
    SELECT DISTINCT * FROM state_vaccine_feed
), f AS (
    SELECT trim(state) AS state,
           CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(updated_on, '%d/%m/%Y')::DATE END AS date, * EXCLUDE (state)
    FROM feed
)
, t AS (
    SELECT state, district, date,
           sum(CASE WHEN total_doses_administered = floor(total_doses_administered)
                    THEN total_doses_administered::BIGINT END)::BIGINT AS total_doses
    FROM f GROUP BY state, district, date
    HAVING sum(CASE WHEN total_doses_administered = floor(total_doses_administered)
                    THEN total_doses_administered::BIGINT END) IS NOT NULL
)
SELECT a.state, a.district, a.date, a.total_doses, a.total_doses - b.total_doses AS daily_doses
FROM t a LEFT JOIN t b ON b.state = a.state AND b.district = a.district AND b.date = a.date - 1
