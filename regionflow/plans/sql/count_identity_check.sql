-- Rows breaking confirmed = deaths + recovered + active.
SELECT source_file, combined_key, confirmed, deaths, recovered, active,
       confirmed - (deaths + recovered + active) AS difference
FROM case_reports
WHERE confirmed IS NOT NULL AND deaths IS NOT NULL AND recovered IS NOT NULL
  AND active IS NOT NULL AND confirmed <> deaths + recovered + active
