-- Daily state totals of the hot country, one report per county and day.
WITH r AS (
    SELECT admin2, province_state, strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date,
           last_update, confirmed, coalesce(total_test_results, people_tested) AS tests, deaths,
           people_hospitalized
    FROM us_reports
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY admin2, province_state, report_date
                                     ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
                                              tests DESC NULLS LAST, deaths DESC NULLS LAST,
                                              people_hospitalized DESC NULLS LAST) AS rn
        FROM r) t WHERE rn = 1
)
SELECT province_state, report_date, count(*)::BIGINT AS areas, sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths, sum(tests)::BIGINT AS tests,
       sum(people_hospitalized)::BIGINT AS people_hospitalized
FROM best GROUP BY province_state, report_date
