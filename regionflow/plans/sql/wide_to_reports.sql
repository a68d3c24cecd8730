-- The wide series as long rows, one per area and non-NULL day cell.
SELECT uid, country_region, province_state, admin2, strptime(day, 'd_%Y_%m_%d')::DATE AS date, confirmed
FROM (UNPIVOT (SELECT uid, country_region, province_state, admin2, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')
               FROM confirmed_wide)
      ON COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME day VALUE confirmed)
