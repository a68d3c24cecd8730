-- Area reports joined to the same day's vaccination counts of the same-named location.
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
), vacc AS (
    SELECT location, date, max(total_vaccinations) AS total_vaccinations,
           max(people_vaccinated) AS people_vaccinated,
           max(people_fully_vaccinated) AS people_fully_vaccinated
    FROM vaccinations GROUP BY location, date
)
SELECT r.country_region, r.province_state, r.admin2, v.date, r.confirmed, r.deaths,
       v.total_vaccinations, v.people_vaccinated, v.people_fully_vaccinated
FROM reports r JOIN vacc v ON v.location = r.admin2 AND v.date = r.report_date
