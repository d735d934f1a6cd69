"""Load raw deliveries: sales files line by line, and requests through the item dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.encoding import dense_codes, encode_strict
from panelcast.session import work_path
from panelcast.sources.tables import SALES, read_table

# One field each for id, date, store, item, units and promotion; a field may stand in quotes.
SALES_LINE = (r'(?i)\A("?)[0-9]+\1,("?)[0-9]{4}-[0-9]{2}-[0-9]{2}\2,("?)[0-9]+\3,("?)[0-9]+\4,'
              r'("?)(?:-?[0-9]+(?:\.[0-9]+)?)?\5,("?)(?:true|false)?\6\z')
REQUIRED = ["id", "date", "store_nbr", "item_nbr"]


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Add ``sale``, the typed row of a CSV line, null if any field is invalid.

    Only the units and the promotion may be empty. Header lines (the first of a file) are
    left out. Numbers that don't fit their column and days that don't exist are invalid.
    """
    rows = lines.where("line_nbr > 1").withColumn(
        "sale", F.from_csv("line", SALES.simpleString()[len("struct<"):-1].replace(":", " "),
                           {"mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"}))
    complete = F.col("line").rlike(SALES_LINE)
    for name in REQUIRED:
        complete = complete & F.col(f"sale.{name}").isNotNull()
    return rows.withColumn("sale", F.when(complete, F.col("sale")))


def sales_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid lines of all sales files as a typed table and set the others aside."""
    root = work_path(spark, "sales_files")
    parsed = parse_sales_lines(read_table(spark, tables_dir, "sales_files"))
    (parsed.where("sale is null").select("line_id", "file_nbr", "line_nbr", "line")
     .write.parquet(f"{root}/invalid"))
    parsed.where("sale is not null").select("line_id", "sale.*").write.parquet(f"{root}/sales")
    return spark.read.parquet(f"{root}/sales")


def strict_request_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and narrow the requests; an item that ``products`` lacks fails the job.

    Unlisted items are looked for first, so a failure names one and nothing is written.
    """
    products = read_table(spark, tables_dir, "products")
    requests = read_table(spark, tables_dir, "forecast_requests")
    unlisted = (requests.where("item_nbr IS NOT NULL").select("item_nbr").distinct()
                .join(products, "item_nbr", "left_anti").agg(F.min("item_nbr")).first()[0])
    if unlisted is not None:
        raise ValueError(f"item_nbr missing from dictionary: {unlisted}")
    coded = encode_strict(requests, "item_nbr", dense_codes(products, "item_nbr"), "item_code")
    path = work_path(spark, "encoded_requests")
    (coded.select("id", "date", F.col("store_nbr").cast("smallint").alias("store_nbr"), "item_code",
                  "onpromotion").write.parquet(path))
    return spark.read.parquet(path)
