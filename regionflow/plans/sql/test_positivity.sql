-- Seven-day positivity: new cases over new tests between a day and seven days before.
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
), d AS (
    SELECT province_state, report_date, sum(confirmed)::BIGINT AS confirmed, sum(tests)::BIGINT AS tests
    FROM best GROUP BY province_state, report_date
)
SELECT a.province_state, a.report_date, a.confirmed, a.tests,
       CASE WHEN b.report_date IS NOT NULL AND a.tests - b.tests > 0
            THEN (a.confirmed - b.confirmed)::DOUBLE / (a.tests - b.tests)::DOUBLE END AS positivity_7d
FROM d a LEFT JOIN d b ON b.province_state = a.province_state AND b.report_date = a.report_date - 7
