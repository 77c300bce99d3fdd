-- Four equal-width bins of trip totals.
WITH {trips_common}, s AS (
  SELECT CASE WHEN min(total_price) = max(total_price) THEN min(total_price)::DOUBLE - 0.5 ELSE min(total_price)::DOUBLE END AS lo,
         CASE WHEN min(total_price) = max(total_price) THEN max(total_price)::DOUBLE + 0.5 ELSE max(total_price)::DOUBLE END AS hi
  FROM trips),
b AS (SELECT range AS bin FROM range(1, 5)),
c AS (SELECT least(greatest(CAST(floor((t.total_price::DOUBLE - s.lo) / ((s.hi - s.lo) / 4)) AS INTEGER) + 1, 1), 4) AS bin,
             count(*) AS n
      FROM trips t, s GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 4 AS lower,
       CASE WHEN b.bin = 4 THEN s.hi ELSE s.lo + b.bin * (s.hi - s.lo) / 4 END AS upper,
       coalesce(c.n, 0) AS count
FROM b CROSS JOIN s LEFT JOIN c USING (bin)
