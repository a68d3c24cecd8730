-- The vaccination series joined to location metadata by exact name.
SELECT v.location, v.date, v.total_vaccinations, v.people_vaccinated, v.people_fully_vaccinated,
       v.total_distributed, m.iso_code, m.vaccines, m.source_name
FROM vaccinations v JOIN vaccine_locations m ON m.location = v.location
