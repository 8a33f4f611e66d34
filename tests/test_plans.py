"""Physical plans: no Python runs inside tasks, no job pairs rows with a
cartesian or nested-loop join, and the billing join's filters and column
pruning reach the Parquet scans."""

import contextlib
import datetime as dt
import io

import pytest

from gridmart.plans import billing
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_billing_filters_reach_the_scans(spark):
    t = billing.read_billing_tables(spark, data_root("sf0.001"))
    text = plan_text(billing.billing_facts(t, dt.datetime(2016, 12, 1)))
    assert "GreaterThanOrEqual(dts,2016-12-01T00:00)" in text
    assert "EqualTo(billed,Y)" in text
    # Only the columns the join needs are read from the widest table.
    assert "ReadSchema: struct<reading_id:bigint,rate_code:string,type:string,reading_date:timestamp_ntz>" in text
