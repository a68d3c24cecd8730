-- The restated series where it has a figure, the area's daily report elsewhere.
WITH reports AS (
    SELECT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date, confirmed, deaths, recovered
    FROM case_reports
    QUALIFY row_number() OVER (
        PARTITION BY trim(country_region), province_state, admin2, report_date
        ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                 recovered DESC NULLS LAST, active DESC NULLS LAST) = 1
), series AS (
    SELECT trim(country_region) AS country_region, province_state, admin2,
           strptime(day, 'd_%Y_%m_%d')::DATE AS report_date, max(value) AS value
    FROM (UNPIVOT (SELECT country_region, province_state, admin2, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')
                   FROM confirmed_wide)
          ON COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME day VALUE value)
    GROUP BY ALL
)
SELECT coalesce(r.country_region, s.country_region) AS country_region,
       coalesce(r.province_state, s.province_state) AS province_state, coalesce(r.admin2, s.admin2) AS admin2,
       coalesce(r.report_date, s.report_date) AS report_date, coalesce(s.value, r.confirmed) AS confirmed,
       r.deaths, r.recovered, s.value <> r.confirmed AS restated
FROM reports r FULL JOIN series s
    ON r.country_region = s.country_region AND r.report_date = s.report_date
   AND coalesce(r.province_state, chr(1)) = coalesce(s.province_state, chr(1))
   AND coalesce(r.admin2, chr(1)) = coalesce(s.admin2, chr(1))
