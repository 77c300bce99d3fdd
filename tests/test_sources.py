"""CSV hand-off round trip and group fills on made-up rows."""

import os
import tempfile
from decimal import Decimal

from tillroll.operators import stats
from tillroll.plans.features import trip_features_csv, trip_rows
from tillroll.sources import sinks
from tillroll.sources.tables import Tables

from .oracle import assert_matches


def test_csv_round_trip(spark, odd):
    trips = trip_rows(Tables(spark, odd))
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "trips")
    sinks.write_csv(trips, path)
    back = sinks.read_csv(spark, path, trips.schema)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_csv_keeps_any_text(spark, tmp_path):
    # Made up for the test.
    texts = [None, "", " ", " a ", '"', '""', 'say "x"', "a,b", "\\", 'c\\"d', "\\n", "one\ntwo", "one\r\ntwo", "a\rb", "\n", "0", "żółć", "#x", "null", '",\n"']
    rows = [(i, t, 0.1 + i / 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, x double")
    sinks.write_csv(df, str(tmp_path / "texts"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "texts"), df.schema).collect())) == rows
    sinks.write_csv(df.select("text", "id"), str(tmp_path / "first"))
    assert sorted((r.id, r.text) for r in sinks.read_csv(spark, str(tmp_path / "first"), df.select("text", "id").schema).collect()) == [r[:2] for r in rows]


def test_fill_from_group(spark):
    rows = [(1, None, Decimal("1.00")), (1, 2, None), (1, 3, Decimal("2.00")), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, n int, s decimal(18,2)")
    got = sorted(stats.fill_from_group(df, "k", ["n", "s"]).collect())
    assert [(r.k, r.n, r.s) for r in got] == [(1, 2, Decimal("2.00")), (1, 3, Decimal("1.00")), (1, 3, Decimal("2.00")),
                                              (2, None, None)]
    summed = sorted(stats.fill_from_group(df, "k", ["n"], "sum").collect())
    assert [r.n for r in summed] == [2, 3, 5, None]
