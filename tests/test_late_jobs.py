"""Late sales merged into the sales table, on made-up deliveries."""

from datetime import date

from panelcast.plans.late_jobs import recent_features, refresh_late_sales
from panelcast.session import work_path
from panelcast.sources.tables import SCHEMAS

DAY = date(2017, 8, 15)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_a_second_refresh_changes_nothing(spark):
    sales = spark.createDataFrame([(1, DAY, 1, 10, 3.0, True), (9, DAY, 1, 11, 2.0, None), (5, DAY, 2, 10, 1.0, False)],
                                  SCHEMAS["sales_history"])
    lines = ["header", "4,2017-08-15,1,10,7,false", "4,2017-08-15,1,10,8,false", "8,2017-08-15,1,11,5,",
             "6,2017-08-14,3,10,,true", "7,2017-08-32,2,10,1,true"]
    lines = spark.createDataFrame([(k, 1, k + 1, x) for k, x in enumerate(lines)], SCHEMAS["sales_files"])
    # The stored features of the untouched series are marked, to tell that they are not computed anew.
    stored = recent_features(sales.where("store_nbr = 1")).union(
        spark.createDataFrame([(2, 10, -1.0, -1.0, -1)], "store_nbr int, item_nbr long, a double, b double, c int"))
    first, second = work_path(spark, "late"), work_path(spark, "late")
    changed = refresh_late_sales(sales, stored, lines, first)
    assert rows_of(changed.select("store_nbr", "item_nbr", "late_days", "promo_14")) == [
        (1, 10, 1, 0), (1, 11, 0, 0), (3, 10, 1, 1)]
    merged, features = (spark.read.parquet(f"{first}/{name}") for name in ("sales", "features"))
    assert rows_of(merged.select("store_nbr", "item_nbr", "id", "unit_sales").where("unit_sales is not null")) == [
        (1, 10, 4, 7.0), (1, 11, 9, 2.0), (2, 10, 5, 1.0)]
    assert rows_of(features.where("store_nbr = 2")) == [(2, 10, -1.0, -1.0, -1)]
    assert rows_of(spark.read.parquet(f"{first}/invalid").select("file_nbr", "line_nbr")) == [(1, 6)]

    again = refresh_late_sales(merged, features, lines, second)
    assert {r["late_days"] for r in again.collect()} == {0}
    assert rows_of(spark.read.parquet(f"{second}/features")) == rows_of(features)
    assert rows_of(spark.read.parquet(f"{second}/sales").drop("is_late").na.fill(0)) == rows_of(
        merged.drop("is_late").na.fill(0))
