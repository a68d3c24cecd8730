-- Seven-day mean of each province's daily new cases.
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
), prov AS (
    SELECT country_region, province_state, report_date, sum(confirmed)::BIGINT AS confirmed
    FROM reports WHERE province_state IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT c.country_region, c.province_state, c.report_date, c.confirmed - p.confirmed AS new_cases
    FROM prov c LEFT JOIN prov p
      ON p.country_region = c.country_region AND p.province_state = c.province_state
     AND p.report_date = c.report_date - 1
)
SELECT d.country_region, d.province_state, d.report_date, avg(p.new_cases) AS new_cases_7d
FROM daily d JOIN daily p
  ON p.country_region = d.country_region AND p.province_state = d.province_state
 AND p.report_date BETWEEN d.report_date - 6 AND d.report_date
GROUP BY d.country_region, d.province_state, d.report_date
