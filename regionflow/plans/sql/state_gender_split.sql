-- Female share of vaccinated individuals per state on its latest feed date.
WITH feed AS (
    SELECT DISTINCT * FROM state_vaccine_feed
), f AS (
    SELECT trim(state) AS state,
           CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(updated_on, '%d/%m/%Y')::DATE END AS date, * EXCLUDE (state)
    FROM feed
)
, latest AS (SELECT state, max(date) AS date FROM f GROUP BY state),
s AS (
    SELECT f.state, f.date, sum(CASE WHEN male_individuals_vaccinated = floor(male_individuals_vaccinated) THEN male_individuals_vaccinated::BIGINT END)::BIGINT AS male,
           sum(CASE WHEN female_individuals_vaccinated = floor(female_individuals_vaccinated) THEN female_individuals_vaccinated::BIGINT END)::BIGINT AS female,
           sum(CASE WHEN transgender_individuals_vaccinated = floor(transgender_individuals_vaccinated) THEN transgender_individuals_vaccinated::BIGINT END)::BIGINT AS transgender
    FROM f JOIN latest l ON l.state = f.state AND l.date IS NOT DISTINCT FROM f.date
    GROUP BY f.state, f.date
)
SELECT state, date, male, female, transgender,
       CASE WHEN male IS NULL AND female IS NULL AND transgender IS NULL THEN NULL
            WHEN coalesce(male, 0) + coalesce(female, 0) + coalesce(transgender, 0) = 0 THEN NULL
            ELSE coalesce(female, 0)::DOUBLE
                 / (coalesce(male, 0) + coalesce(female, 0) + coalesce(transgender, 0))::DOUBLE END
           AS female_share
FROM s
