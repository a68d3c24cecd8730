-- Location metadata with the last observation date read as yyyy-MM-dd or dd/MM/yyyy.
SELECT location, iso_code, vaccines,
       coalesce(CASE WHEN regexp_full_match(last_observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(last_observation_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(last_observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(last_observation_date, '%d/%m/%Y')::DATE END) AS last_observation_date,
       source_name, source_website
FROM vaccine_locations
