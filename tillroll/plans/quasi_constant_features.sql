-- Share of the commonest value per wide column (null counted as a value).
WITH {trips_common}, {wide_common},
txt AS (SELECT receipt_id AS _rid, coalesce(COLUMNS(* EXCLUDE (household_id, receipt_id))::VARCHAR, '<null>') FROM wide),
u AS (UNPIVOT txt ON COLUMNS(* EXCLUDE (_rid)) INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS n FROM u GROUP BY ALL)
SELECT "column", max(n) / sum(n) AS top_share, bool_or(value = '<null>') AS has_nulls, max(n) / sum(n) >= 0.998 AS flagged
FROM c GROUP BY "column"
