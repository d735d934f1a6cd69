"""Calendar parts, token extraction, metrics and output rules on made-up rows."""

import math
from datetime import date

import pytest
from panelcast.plans.wifi_jobs import with_calendar_parts, with_connected_token


def test_calendar_parts(spark):
    df = spark.createDataFrame([(1, "2017-08-06 21:30", "x"), (2, "2017-8-6 9:5", None),
                                (3, None, None)], "scan_id long, time_stamp string, wifi_infos string")
    got = {r.scan_id: r for r in with_calendar_parts(df).collect()}
    a = got[1]
    assert (a.year, a.month, a.weekday, a.day, a.hour) == (2017, 8, 6, 6, 21.5)
    b = got[2]
    assert (b.day, b.hour) == (6, pytest.approx(9 + 5 / 60))
    assert got[3].year is None
    assert "time_stamp" not in with_calendar_parts(df).columns


def test_unparseable_timestamp_fails(spark):
    df = spark.createDataFrame([(1, "not a time", None)], "scan_id long, time_stamp string, wifi_infos string")
    with pytest.raises(Exception):
        with_calendar_parts(df).collect()


def test_connected_token(spark):
    # Made-up scans: network ids and strengths are invented.
    df = spark.createDataFrame([(1, "t", "b_1|-70|false;b_2|-55|true;b_3|-40|true"),
                                (2, "t", "b_1|-70|false"), (3, "t", None)],
                               "scan_id long, time_stamp string, wifi_infos string")
    got = {r.scan_id: (r.ssid, r.intensity, r.wifi) for r in with_connected_token(df).collect()}
    assert got == {1: ("b_2", "-55", 1), 2: (None, None, 0), 3: (None, None, 0)}
