-- Newest known figure of each measure per location, with its date.
WITH m AS (
    SELECT location, date, measure, max(value) AS value
    FROM (UNPIVOT (SELECT location, date, total_cases, total_deaths, total_tests, people_vaccinated,
                          people_fully_vaccinated, population FROM merged_feed)
          ON total_cases, total_deaths, total_tests, people_vaccinated, people_fully_vaccinated, population
          INTO NAME measure VALUE value)
    GROUP BY ALL
), newest AS (
    SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY location, measure ORDER BY date DESC) = 1
), card AS (
    SELECT location,
           max(value) FILTER (measure = 'total_cases') AS total_cases,
           max(date) FILTER (measure = 'total_cases') AS total_cases_date,
           max(value) FILTER (measure = 'total_deaths') AS total_deaths,
           max(date) FILTER (measure = 'total_deaths') AS total_deaths_date,
           max(value) FILTER (measure = 'total_tests') AS total_tests,
           max(date) FILTER (measure = 'total_tests') AS total_tests_date,
           max(value) FILTER (measure = 'people_vaccinated') AS people_vaccinated,
           max(date) FILTER (measure = 'people_vaccinated') AS people_vaccinated_date,
           max(value) FILTER (measure = 'people_fully_vaccinated') AS people_fully_vaccinated,
           max(date) FILTER (measure = 'people_fully_vaccinated') AS people_fully_vaccinated_date,
           max(value) FILTER (measure = 'population') AS population
    FROM (SELECT DISTINCT location FROM merged_feed) LEFT JOIN newest USING (location)
    GROUP BY location
)
SELECT *, 100.0::DOUBLE * people_fully_vaccinated / nullif(population, 0) AS fully_vaccinated_per_hundred FROM card
