-- Calendar and clock fields of every receipt's latest version.
WITH {trips_common}, k AS (
  SELECT receipt_id, receipt_date,
    TRY_CAST(nullif(regexp_extract(receipt_time, '^\s*(?:\d+ days\s+)?(\d+):', 1), '') AS INTEGER) AS h,
    receipt_date - CAST(dayofweek(receipt_date) AS INTEGER) AS s
  FROM latest)
SELECT receipt_id, receipt_date, CAST(isodow(receipt_date) AS INTEGER) AS week_day_numeric,
  dayname(receipt_date) AS week_day_name,
  CAST(isoyear(receipt_date) AS VARCHAR) || '_' || CAST(week(receipt_date) AS VARCHAR) AS iso_week,
  CAST(year(s) * 100 + floor((dayofyear(s) - 1) / 7) + 1 AS INTEGER) AS sunday_week,
  CASE WHEN h BETWEEN 0 AND 23 THEN h END AS hour,
  CASE WHEN h BETWEEN 0 AND 7 THEN 'Early' WHEN h BETWEEN 8 AND 11 THEN 'Morning'
       WHEN h BETWEEN 12 AND 17 THEN 'Afternoon' WHEN h BETWEEN 18 AND 20 THEN 'Evening'
       WHEN h BETWEEN 21 AND 23 THEN 'Late_night' END AS part_of_day
FROM k
