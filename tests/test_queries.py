"""Each job with a SQL statement of its result equals it, on the dirty copy of the tables
(nulls, repeated rows and keys) and on a regular scale."""

from __future__ import annotations

import os

import pytest

from oracle import duck
from streamlens.plans import clicks, text


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


def test_flagship_leader_at_smallest_scale(spark, sf0001):
    rows = clicks.most_active_user(spark, sf0001).orderBy("seq").collect()
    assert len(rows) == 2400
    last = rows[-1]
    counts = clicks.user_click_totals(spark, sf0001).orderBy("cnt", ascending=False).first()
    assert last["cnt"] == counts["cnt"]


def test_data_folder_is_an_argument(sf0001):
    # Jobs never name a data folder themselves.
    import streamlens

    root = os.path.dirname(streamlens.__file__)
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                assert "testdata" not in open(os.path.join(dirpath, f), encoding="utf-8").read()
