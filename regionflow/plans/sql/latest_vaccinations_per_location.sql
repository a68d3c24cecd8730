-- All rows of each location's latest date with a reported total (join to the per-location maximum).
SELECT v.location, v.date, v.total_vaccinations, v.people_vaccinated, v.people_fully_vaccinated,
       v.total_distributed
FROM vaccinations v
JOIN (SELECT location, max(date) AS m FROM vaccinations WHERE total_vaccinations IS NOT NULL
      GROUP BY location) l ON l.location = v.location AND l.m = v.date
WHERE v.total_vaccinations IS NOT NULL
