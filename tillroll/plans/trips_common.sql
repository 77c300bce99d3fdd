-- Shared CTEs (prefix of other check queries): latest receipt versions,
-- trips, first payments and trip features, over tables registered as views.
latest AS (
  SELECT * FROM receipts
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY date_added DESC) = 1
),
trips AS (SELECT * FROM latest WHERE total_price > 0),
first_pay AS (
  SELECT receipt_id, payment_type, card_source FROM payments
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY payment_id) = 1
),
base AS (
  SELECT t.*, v.venue, p.payment_type, p.card_source,
         CAST(isoyear(t.receipt_date) AS VARCHAR) || '_' || CAST(week(t.receipt_date) AS VARCHAR) AS week
  FROM trips t
  LEFT JOIN venue_details v USING (venue_id)
  LEFT JOIN first_pay p USING (receipt_id)
),
gaps AS (
  SELECT *, CASE WHEN prev_date IS NULL THEN 0
                 ELSE CAST(receipt_date - prev_date AS INTEGER) END AS date_diff
  FROM (SELECT *, lag(receipt_date) OVER (PARTITION BY household_id ORDER BY receipt_date, receipt_id) AS prev_date
        FROM base)
),
weekly AS (
  SELECT *,
    count(*) OVER w AS nbr_trips_per_wk,
    CAST(sum(total_nbr_of_items) OVER w AS BIGINT) AS nbr_items_per_wk,
    CAST(sum(total_price) OVER w AS DECIMAL(28,2)) AS expenditure_per_wk
  FROM gaps
  WINDOW w AS (PARTITION BY household_id, week)
),
trip_features AS (
  SELECT household_id, receipt_id, receipt_date, week, venue, payment_type, card_source,
    dayname(receipt_date) AS week_day_name,
    CASE WHEN hr BETWEEN 0 AND 7 THEN 'Early' WHEN hr BETWEEN 8 AND 11 THEN 'Morning'
         WHEN hr BETWEEN 12 AND 17 THEN 'Afternoon' WHEN hr BETWEEN 18 AND 20 THEN 'Evening'
         WHEN hr BETWEEN 21 AND 23 THEN 'Late_night' END AS part_of_day,
    total_nbr_of_items, date_diff, hr AS hour, nbr_trips_per_wk, nbr_items_per_wk,
    CAST(nbr_trips_per_wk < 5 AS INTEGER) AS trips_lt_5, total_price, expenditure_per_wk,
    CASE WHEN nbr_items_per_wk <> 0 THEN total_nbr_of_items::DOUBLE / nbr_items_per_wk END AS nbr_items_wk_perc,
    CASE WHEN expenditure_per_wk <> 0 THEN total_price::DOUBLE / expenditure_per_wk::DOUBLE END AS total_exp_wk_perc,
    CASE WHEN nbr_items_per_wk <> 0 THEN expenditure_per_wk::DOUBLE / nbr_items_per_wk END AS avg_exp_item_per_wk
  FROM (SELECT *, CASE WHEN TRY_CAST(nullif(regexp_extract(receipt_time, '^\s*(?:\d+ days\s+)?(\d+):', 1), '') AS INTEGER) BETWEEN 0 AND 23
                       THEN TRY_CAST(nullif(regexp_extract(receipt_time, '^\s*(?:\d+ days\s+)?(\d+):', 1), '') AS INTEGER) END AS hr
        FROM weekly)
)
