-- People with a later dose but no first-dose record.
SELECT person_id, min(dose_number)::INTEGER AS first_recorded_dose, min(administered_on) AS first_date,
       count(DISTINCT dose_id)::BIGINT AS records
FROM dose_records GROUP BY person_id
HAVING bool_or(dose_number >= 2) AND NOT bool_or(dose_number = 1)
