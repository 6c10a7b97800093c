"""Every job that has reference SQL returns exactly the rows of that SQL,
on the smallest dataset and on the copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from matchflow import entrypoints
from matchflow.reference_sql import statements

ORDERED = {"teams_by_games", "decision_report"}
SQL = statements()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, root, dataset, name):
    data_dir = os.path.join(root, dataset)
    result = getattr(entrypoints, name)(spark, data_dir)
    problem = diff(result, duck(data_dir), SQL[name], ordered=name in ORDERED)
    assert problem is None, problem
