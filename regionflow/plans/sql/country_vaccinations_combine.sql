-- Both per-location feeds stacked by column name under upper-case names.
SELECT location AS LOCATION, date AS DATE, NULL::VARCHAR AS VACCINE,
       total_vaccinations AS TOTAL_VACCINATIONS, people_vaccinated AS PEOPLE_VACCINATED,
       people_fully_vaccinated AS PEOPLE_FULLY_VACCINATED
FROM vaccinations
UNION ALL
SELECT location, date, vaccine, total_vaccinations, NULL::BIGINT, NULL::BIGINT FROM doses_by_vaccine
