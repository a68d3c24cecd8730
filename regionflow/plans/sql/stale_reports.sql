-- Reports whose update time did not advance past the area's earlier report days.
WITH k AS (
    SELECT DISTINCT trim(country_region) AS country_region, province_state, admin2,
           strptime(substr(source_file, 1, 10), '%m-%d-%Y')::DATE AS report_date, last_update
    FROM case_reports WHERE last_update IS NOT NULL
), prev AS (
    SELECT a.country_region, a.province_state, a.admin2, a.report_date, a.last_update,
           (SELECT max(b.last_update) FROM k b
            WHERE b.country_region = a.country_region
              AND b.province_state IS NOT DISTINCT FROM a.province_state
              AND b.admin2 = a.admin2 AND b.report_date < a.report_date) AS previous_last_update
    FROM k a
)
SELECT * FROM prev WHERE last_update <= previous_last_update
