-- Deaths over confirmed, in percent, from each area's latest report.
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
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_region, province_state, admin2
            ORDER BY report_date DESC) AS rn2
        FROM reports) t
    WHERE rn2 = 1
)
SELECT country_region, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       CASE WHEN sum(confirmed) = 0 THEN NULL
            ELSE sum(deaths)::DOUBLE * 100.0 / sum(confirmed)::DOUBLE END AS case_fatality_pct
FROM latest GROUP BY country_region
