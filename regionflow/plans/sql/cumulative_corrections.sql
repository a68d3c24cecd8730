-- Reports whose cumulative confirmed fell below the area's previous non-NULL report.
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
), ordered AS (
    SELECT *, lag(confirmed) OVER (PARTITION BY country_region, province_state, admin2
                                   ORDER BY report_date) AS previous_confirmed
    FROM reports WHERE confirmed IS NOT NULL
)
SELECT country_region, province_state, admin2, report_date, confirmed, previous_confirmed,
       previous_confirmed - confirmed AS "drop"
FROM ordered WHERE confirmed < previous_confirmed
