-- The wide trip table: trip features, every category's count, then each category's details.
WITH {trips_common}, {wide_common}
SELECT * FROM wide
