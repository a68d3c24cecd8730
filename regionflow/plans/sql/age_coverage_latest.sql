-- Latest coverage per location and age group.
SELECT location, age_group, date, people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred
FROM (SELECT *, row_number() OVER (PARTITION BY location, age_group ORDER BY date DESC,
                 people_vaccinated_per_hundred DESC NULLS LAST,
                 people_fully_vaccinated_per_hundred DESC NULLS LAST) AS rn
      FROM doses_by_age) t
WHERE rn = 1
