-- Transport counts keyed by the litre (19 or 11) become one item.
WITH {trips_common}, {wide_common}
SELECT receipt_id, transport, CASE WHEN transport IN (19, 11) THEN 1 ELSE transport END AS transport_corrected FROM wide
