-- Area report days with more than one distinct set of figures.
WITH k AS (
    SELECT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date,
           confirmed, deaths, recovered, active
    FROM case_reports
)
SELECT country_region, province_state, admin2, report_date,
       count(DISTINCT (confirmed, deaths, recovered, active))::BIGINT AS versions,
       min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed
FROM k GROUP BY country_region, province_state, admin2, report_date
HAVING count(DISTINCT (confirmed, deaths, recovered, active)) >= 2
