-- Days from first to second dose per vaccine.
WITH first AS (
    SELECT person_id, arg_min(vaccine, (administered_on, dose_id)) AS vaccine,
           min(administered_on) AS d1
    FROM dose_records WHERE dose_number = 1 GROUP BY person_id
), second AS (
    SELECT person_id, min(administered_on) AS d2 FROM dose_records WHERE dose_number = 2 GROUP BY person_id
), iv AS (SELECT f.vaccine, (s.d2 - f.d1) AS days FROM first f JOIN second s USING (person_id))
SELECT vaccine, count(*)::BIGINT AS people, min(days)::INTEGER AS min_days,
       quantile_disc(days, 0.5)::INTEGER AS median_days, avg(days) AS mean_days,
       max(days)::INTEGER AS max_days
FROM iv GROUP BY vaccine
