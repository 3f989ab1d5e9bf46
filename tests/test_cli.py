"""Test the CLI using the shared test SparkSession."""

import csv
from pathlib import Path

import pytest

from jobtrail import cli
from jobtrail.sources.stored import StoredTable
from tests.compare import to_sorted_tuples


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_recommended_settings_apply_only_when_unset(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
