"""The saved trip table, brought up to date after later loads."""

import os

import pytest
from tillroll.plans import features as fe

from .oracle import assert_matches


def test_a_stopped_refresh_goes_on(spark, sf0001, tmp_path):
    out = str(tmp_path / "trips")
    # Made up for the test: a run that stopped while it wrote the changes left an unfinished folder.
    os.makedirs(os.path.join(out, "changes"))
    changes = fe.refresh_trip_features(spark, sf0001, out_dir=out)
    assert changes.count() > 0 and fe.refresh_trip_features(spark, sf0001, out_dir=out).count() == changes.count()
    assert sorted(os.listdir(out)) == ["changes", "changes-2", "refreshed", "saved"]
