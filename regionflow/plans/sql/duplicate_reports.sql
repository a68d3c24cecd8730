-- Case rows that occur more than once, with their number of copies.
SELECT source_file, fips, admin2, province_state, country_region, last_update, lat, long_,
       confirmed, deaths, recovered, active, combined_key, incident_rate, case_fatality_ratio,
       count(*)::BIGINT AS copies
FROM case_reports GROUP BY ALL HAVING count(*) >= 2
