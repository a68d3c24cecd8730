SELECT location AS extract, date, total_cases, new_cases, new_cases_smoothed, total_deaths, new_deaths,
       new_deaths_smoothed, new_tests, total_tests, positive_rate, tests_per_case, total_vaccinations,
       people_vaccinated, people_fully_vaccinated, new_vaccinations
FROM merged_feed
