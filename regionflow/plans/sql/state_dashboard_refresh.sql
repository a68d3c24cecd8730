WITH country AS (
  SELECT c.country_region
  FROM place_codes c
  LEFT JOIN (SELECT DISTINCT trim(state, ' ') AS state FROM state_vaccine_feed) f ON f.state = c.province_state
  GROUP BY c.country_region
  ORDER BY count(DISTINCT f.state) DESC, c.country_region
  LIMIT 1
), areas AS (
  SELECT province_state, confirmed, deaths
  FROM case_reports
  WHERE trim(country_region, ' ') = (SELECT country_region FROM country)
  QUALIFY row_number() OVER (
    PARTITION BY province_state, admin2
    ORDER BY strptime(left(source_file, 10), '%m-%d-%Y') DESC, last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
      deaths DESC NULLS LAST, recovered DESC NULLS LAST, active DESC NULLS LAST) = 1
), cases AS (
  SELECT province_state, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
  FROM areas GROUP BY province_state
), feed AS (
  SELECT trim(state, ' ') AS state, district, first_dose_administered AS a, second_dose_administered AS b
  FROM state_vaccine_feed
  QUALIFY rank() OVER (PARTITION BY trim(state, ' '), district ORDER BY strptime(updated_on, '%d/%m/%Y') DESC) = 1
), doses AS (
  SELECT state, sum(a)::BIGINT AS first_doses, sum(b)::BIGINT AS second_doses
  FROM (SELECT state, district, max(a) AS a, max(b) AS b FROM feed GROUP BY state, district)
  GROUP BY state
)
SELECT p.province_state, p.code, p.population, c.confirmed, c.deaths, d.first_doses, d.second_doses
FROM place_codes p
LEFT JOIN cases c ON c.province_state = p.province_state
LEFT JOIN doses d ON d.state = p.province_state
WHERE p.country_region = (SELECT country_region FROM country)
