-- Locations whose listed vaccines differ from the reported ones.
WITH reported AS (
    SELECT location, list_sort(list_distinct(list(nullif(trim(vaccine), '')))) AS reported
    FROM doses_by_vaccine GROUP BY location
), listed AS (
    SELECT location,
           list_sort(list_distinct(list_filter(list_transform(string_split(vaccines, ','), lambda x: trim(x)),
                                               lambda x: x <> ''))) AS listed
    FROM vaccine_locations
)
SELECT l.location,
       list_sort(list_filter(l.listed, lambda x: NOT list_contains(r.reported, x))) AS only_listed,
       list_sort(list_filter(r.reported, lambda x: NOT list_contains(l.listed, x))) AS only_reported
FROM listed l JOIN reported r USING (location)
WHERE len(r.reported) > 0 AND l.listed <> r.reported
