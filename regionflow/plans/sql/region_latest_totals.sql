-- Latest country totals summed per world region of the country lookup.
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
), country AS (
    SELECT country_region, sum(confirmed) AS confirmed, sum(deaths) AS deaths
    FROM latest GROUP BY country_region
), flag AS (
    SELECT country_name, region FROM (
        SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY idx) AS rn
        FROM country_flags) t WHERE rn = 1
)
SELECT f.region, count(*)::BIGINT AS countries, sum(c.confirmed)::BIGINT AS confirmed,
       sum(c.deaths)::BIGINT AS deaths
FROM country c LEFT JOIN flag f ON f.country_name = c.country_region
GROUP BY f.region
