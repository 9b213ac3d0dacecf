"""The command line: report parameters and CSV folders."""

import datetime as dt
import os

import pytest

from telcoscope import jobs
from telcoscope.__main__ import main, parameter


@pytest.fixture(scope="module")
def stored(data_root):
    return os.path.join(data_root, "sf0.001")


def written(folder):
    name = next(name for name in os.listdir(folder) if name.endswith(".csv"))
    with open(f"{folder}/{name}") as file:
        return file.read().splitlines()


@pytest.mark.parametrize("text, value", [("k=25", 25), ("red=7.5", 7.5), ("formatted=True", True), ("as_of=2023-06-30", dt.date(2023, 6, 30)), ("out_dir=/a/b", "/a/b")])
def test_parameters_are_typed(text, value):
    assert parameter(text) == (text.split("=")[0], value)


def test_reports_take_parameters(spark, stored, scratch):
    main(["top_value_customers", stored, "--set", "k=3", "--out", scratch, "--single-file"])
    want = [row.customer_id for row in jobs.top_value_customers(spark, stored, k=3).collect()]
    assert [line.split(",")[0] for line in written(scratch)[1:]] == want and len(want) == 3
    assert jobs.executive_summary(spark, stored, formatted=True).first().churn_rate_pct.endswith("%")
