-- Latest province totals per 100,000 residents of the province.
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
), prov AS (
    SELECT country_region, province_state, sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths
    FROM latest WHERE province_state IS NOT NULL GROUP BY ALL
)
SELECT p.country_region, p.province_state, p.confirmed, p.deaths, c.population,
       CASE WHEN c.population = 0 THEN NULL
            ELSE p.confirmed::DOUBLE * 100000.0 / c.population::DOUBLE END AS cases_per_100k,
       CASE WHEN c.population = 0 THEN NULL
            ELSE p.deaths::DOUBLE * 100000.0 / c.population::DOUBLE END AS deaths_per_100k
FROM prov p JOIN place_codes c
  ON c.country_region = p.country_region AND c.province_state = p.province_state
