-- Stretches of calendar days without a report between an area's consecutive report days.
WITH days AS (
    SELECT DISTINCT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date
    FROM case_reports
), nxt AS (
    SELECT *, lead(report_date) OVER (PARTITION BY country_region, province_state, admin2
                                      ORDER BY report_date) AS next_day
    FROM days
)
SELECT country_region, province_state, admin2, report_date + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - report_date - 1)::INTEGER AS missing_days
FROM nxt WHERE next_day - report_date > 1
