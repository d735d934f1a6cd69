"""Timestamp and token helpers applied to the wifi scan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.scalars import (CONNECTED_TOKEN_PATTERN, calendar_parts, first_match,
                                         parse_minute_timestamp, split_part)
from panelcast.sources.tables import read_table


def with_calendar_parts(df: DataFrame, column: str = "time_stamp") -> DataFrame:
    """Replace a minute timestamp text column by year, month, weekday, day and hour."""
    ts = parse_minute_timestamp(column)
    parts = calendar_parts(ts)
    return df.select(*[c for c in df.columns if c != column],
                     *[v.alias(k) for k, v in parts.items()])


def with_connected_token(df: DataFrame, column: str = "wifi_infos",
                         pattern: str = CONNECTED_TOKEN_PATTERN) -> DataFrame:
    """Replace a token list by the first connected token's ``ssid``, ``intensity`` and a flag."""
    match = first_match(F.col(column), pattern)
    return df.select(*[c for c in df.columns if c != column],
                     split_part(match, "|", 0).alias("ssid"),
                     split_part(match, "|", 1).alias("intensity"),
                     F.when(match.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("wifi"))


def wifi_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan timestamps replaced by their calendar parts."""
    return with_calendar_parts(read_table(spark, tables_dir, "wifi_scans"))


def wifi_connected_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first connected network of each scan, split into id and signal strength."""
    return with_connected_token(read_table(spark, tables_dir, "wifi_scans"))
