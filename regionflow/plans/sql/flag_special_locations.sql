-- Locations flagged by the OWID_ code prefix.
SELECT location, iso_code, starts_with(iso_code, 'OWID_') AS is_special FROM vaccine_locations
