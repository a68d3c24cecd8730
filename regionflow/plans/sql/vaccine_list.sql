-- Sorted distinct vaccine names and the last report date per location.
SELECT location,
       list_sort(list_distinct(list(nullif(trim(vaccine), '')))) AS vaccines,
       max(date) AS last_observation_date
FROM doses_by_vaccine GROUP BY location
