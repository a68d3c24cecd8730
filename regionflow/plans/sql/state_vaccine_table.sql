-- The cleaned state feed joined to the focus country's codes and population.
WITH codes AS (
    SELECT province_state, code, population FROM place_codes
    WHERE country_region = (
        SELECT c.country_region FROM (SELECT DISTINCT state FROM state_vaccine_feed) s
        JOIN place_codes c ON c.province_state = s.state
        GROUP BY c.country_region ORDER BY count(*) DESC, c.country_region LIMIT 1)
)
SELECT CASE WHEN regexp_full_match(f.updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(f.updated_on, '%d/%m/%Y')::DATE END AS updated_on,
       f.state, f.district,
       CASE WHEN total_doses_administered = floor(total_doses_administered) THEN total_doses_administered::BIGINT END AS total_doses_administered,
       CASE WHEN total_sessions_conducted = floor(total_sessions_conducted) THEN total_sessions_conducted::BIGINT END AS total_sessions_conducted,
       CASE WHEN total_sites = floor(total_sites) THEN total_sites::BIGINT END AS total_sites,
       CASE WHEN first_dose_administered = floor(first_dose_administered) THEN first_dose_administered::BIGINT END AS first_dose_administered,
       CASE WHEN second_dose_administered = floor(second_dose_administered) THEN second_dose_administered::BIGINT END AS second_dose_administered,
       CASE WHEN male_individuals_vaccinated = floor(male_individuals_vaccinated) THEN male_individuals_vaccinated::BIGINT END AS male_individuals_vaccinated,
       CASE WHEN female_individuals_vaccinated = floor(female_individuals_vaccinated) THEN female_individuals_vaccinated::BIGINT END AS female_individuals_vaccinated,
       CASE WHEN total_covaxin_administered = floor(total_covaxin_administered) THEN total_covaxin_administered::BIGINT END AS total_covaxin_administered,
       CASE WHEN total_covishield_administered = floor(total_covishield_administered) THEN total_covishield_administered::BIGINT END AS total_covishield_administered,
       CASE WHEN total_individuals_vaccinated = floor(total_individuals_vaccinated) THEN total_individuals_vaccinated::BIGINT END AS total_individuals_vaccinated,
       c.code, c.population
FROM state_vaccine_feed f JOIN codes c ON c.province_state = f.state
