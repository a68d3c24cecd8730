-- Area days where the resolved daily report and the wide series disagree on confirmed.
WITH raw AS (
    SELECT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date,
           last_update, confirmed, deaths, recovered, active
    FROM case_reports
), reports AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_region, province_state, admin2, report_date
            ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
                     deaths DESC NULLS LAST, recovered DESC NULLS LAST,
                     active DESC NULLS LAST) AS rn
        FROM raw) t
    WHERE rn = 1
), cells AS (
    SELECT country_region, province_state, admin2,
           strptime(day, 'd_%Y_%m_%d')::DATE AS date, wide_confirmed
    FROM (UNPIVOT (SELECT country_region, province_state, admin2, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')
                   FROM confirmed_wide)
          ON COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME day VALUE wide_confirmed)
)
SELECT r.country_region, r.province_state, r.admin2, r.report_date,
       r.confirmed AS report_confirmed, c.wide_confirmed, r.confirmed - c.wide_confirmed AS difference
FROM reports r JOIN cells c
  ON c.country_region = r.country_region AND c.province_state IS NOT DISTINCT FROM r.province_state
 AND c.admin2 = r.admin2 AND c.date = r.report_date
WHERE r.confirmed IS NOT NULL AND r.confirmed <> c.wide_confirmed
