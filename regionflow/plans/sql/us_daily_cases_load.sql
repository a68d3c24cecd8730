-- The hot country's reports with reconciled synonyms under upper-case names.
SELECT province_state AS PROVINCE_STATE, country_region AS COUNTRY_REGION, last_update AS LAST_UPDATE,
       lat AS LAT, long_ AS LONG_, confirmed AS CONFIRMED, deaths AS DEATHS, recovered AS RECOVERED,
       active AS ACTIVE, incident_rate AS INCIDENT_RATE,
       coalesce(total_test_results, people_tested) AS TOTAL_TEST_RESULTS,
       people_hospitalized AS PEOPLE_HOSPITALIZED,
       coalesce(case_fatality_ratio, mortality_rate) AS CASE_FATALITY_RATIO,
       testing_rate AS TESTING_RATE, hospitalization_rate AS HOSPITALIZATION_RATE
FROM us_reports
