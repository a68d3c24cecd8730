-- Country confirmed per report day and the change from the previous calendar day.
WITH raw AS (
    SELECT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date,
           last_update, confirmed, deaths, recovered, active
    FROM case_reports
), reports AS (
    SELECT country_region, province_state, admin2, report_date,
           last_update, confirmed, deaths, recovered, active
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_region, province_state, admin2, report_date
            ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
                     deaths DESC NULLS LAST, recovered DESC NULLS LAST,
                     active DESC NULLS LAST) AS rn
        FROM raw) t
    WHERE rn = 1
), country AS (
    SELECT country_region, report_date, sum(confirmed)::BIGINT AS confirmed
    FROM reports GROUP BY ALL HAVING sum(confirmed) IS NOT NULL
), daily AS (
    SELECT c.country_region, c.report_date, c.confirmed,
           c.confirmed - p.confirmed AS new_cases
    FROM country c LEFT JOIN country p
      ON p.country_region = c.country_region AND p.report_date = c.report_date - 1
)
SELECT country_region, report_date, confirmed, new_cases FROM daily
