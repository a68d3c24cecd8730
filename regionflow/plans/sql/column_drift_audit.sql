-- Per report file, how the synonymous test and fatality columns are filled.
SELECT source_file, count(*)::BIGINT AS rows,
       count(people_tested)::BIGINT AS old_tests, count(total_test_results)::BIGINT AS new_tests,
       count(*) FILTER (WHERE people_tested IS NOT NULL AND total_test_results IS NOT NULL)::BIGINT AS both_tests,
       count(*) FILTER (WHERE people_tested <> total_test_results)::BIGINT AS conflicting_tests,
       count(mortality_rate)::BIGINT AS old_ratio, count(case_fatality_ratio)::BIGINT AS new_ratio
FROM us_reports GROUP BY source_file
