-- People with a first dose, and those of them who have every dose of their schedule.
WITH firsts AS (
    SELECT person_id, location, doses_required FROM dose_records WHERE dose_number = 1
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY administered_on, dose_id) = 1
), people AS (
    SELECT f.person_id, f.location,
           count(DISTINCT r.dose_number) FILTER (r.dose_number BETWEEN 1 AND f.doses_required) = f.doses_required AS done
    FROM firsts f JOIN dose_records r USING (person_id) GROUP BY f.person_id, f.location, f.doses_required
)
SELECT location, count(*) AS people_first_dose, count(*) FILTER (done) AS people_completed,
       count(*) FILTER (done) / count(*) AS completion_share
FROM people GROUP BY location
