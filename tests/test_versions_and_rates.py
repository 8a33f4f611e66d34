"""Table versions without rows, and traffic rates of odd captures."""

import datetime as dt
from gridmart.plans import traffic
from gridmart.sources import versions


def test_empty_version_counts(spark, scratch):
    table = f"{scratch}/usage"
    rows = spark.range(3)
    assert versions.latest_version(spark, table) is None
    assert versions.write_version(rows.where("id > 9"), table) == 1
    assert versions.latest_version(spark, table) == 1
    assert versions.write_version(rows, table) == 2
    assert versions.read_version(spark, table, rows.schema).count() == 3


def test_folder_of_a_failed_write_is_passed_over(spark, scratch):
    import os

    table = f"{scratch}/usage"
    versions.write_version(spark.range(2), table)
    os.makedirs(f"{table}/version=2")
    assert versions.latest_version(spark, table) == 1
    assert versions.write_version(spark.range(4), table) == 3


def test_captures_within_one_second_have_no_rate(spark):
    head = "Chain FORWARD (policy DROP {0} packets, {0} bytes)\n"
    rows = spark.createDataFrame([("fw", dt.datetime(2016, 1, 1, 0, 0, 0, us), head.format(us)) for us in (100, 900)],
                                 "host string, captured_at timestamp, capture string")
    got = traffic.traffic_rates(rows).collect()
    assert all(r.seconds == 0 and r.packets_per_second is None for r in got)
