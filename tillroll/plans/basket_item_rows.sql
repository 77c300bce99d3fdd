-- One row per entry of each basket's latest item list.
WITH b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
e AS (SELECT basket_id, household_id, unnest(range(1, len(items) + 1)) AS position, unnest(items) AS entry
      FROM b WHERE len(items) > 0)
SELECT basket_id, household_id, CAST(position AS INTEGER) AS position, entry.name AS name, entry.price AS price FROM e
