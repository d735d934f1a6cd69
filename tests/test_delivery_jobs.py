"""Raw sales lines and strict request encoding, on made-up deliveries."""

from datetime import date

import pytest

from panelcast.plans.delivery_jobs import sales_csv_load, strict_request_encoding
from tests.helpers import write_tables

GOOD = {"7,2017-07-01,1,105,3.5,True": (7, date(2017, 7, 1), 1, 105, 3.5, True),
        '"8","2017-07-02","2","105","-1","false"': (8, date(2017, 7, 2), 2, 105, -1.0, False),
        '9,2017-07-03,3,105,"",': (9, date(2017, 7, 3), 3, 105, None, None)}
BAD = ["", "7,2017-07-01,1,105,3.5", "7,2017-07-01,1,105,3.5,True,", "7,2017-02-30,1,105,3.5,True",
       "7,2017-07-01,99999999999,105,1,True", " 7,2017-07-01,1,105,1,True", "7,2017-07-01,1,,1,True",
       "7,2017-07-01,1,105,1.,True", "7,2017-07-01,1,105,nan,True", '7",2017-07-01,1,105,1,True']


def test_only_valid_lines_are_loaded(spark):
    lines = ["id,date,store_nbr,item_nbr,unit_sales,onpromotion", *GOOD, *BAD, next(iter(GOOD))]
    rows = [(k, 1, k + 1, line) for k, line in enumerate(lines)]
    found = {r[0]: tuple(r)[1:] for r in sales_csv_load(
        spark, write_tables(spark, {"sales_files": rows})).collect()}
    assert found == {1: GOOD[lines[1]], 2: GOOD[lines[2]], 3: GOOD[lines[3]],
                     len(lines) - 1: GOOD[lines[1]]}


def test_an_unlisted_item_fails_the_encoding(spark):
    products = [(k, "A", 1, 0) for k in (30, 10, 20)]
    requests = [(1, date(2017, 8, 16), 5, 30, True), (2, date(2017, 8, 17), 5, 10, False)]
    tables = write_tables(spark, {"products": products, "forecast_requests": requests})
    assert {(r["id"], r["item_code"]) for r in strict_request_encoding(spark, tables).collect()} \
        == {(1, 2), (2, 0)}
    more = requests + [(3, date(2017, 8, 17), 5, 99, False)]
    with pytest.raises(Exception, match="99"):
        strict_request_encoding(spark, write_tables(
            spark, {"products": products, "forecast_requests": more}))
