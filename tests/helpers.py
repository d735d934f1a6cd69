"""Build small input tables in a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from panelcast.sources.tables import SCHEMAS


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows in schema order) as Parquet; missing tables are written empty."""
    root = tempfile.mkdtemp(prefix="panelcast-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema=schema)
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def to_pandas_sorted(df, keys) -> pd.DataFrame:
    return df.toPandas().sort_values(keys).reset_index(drop=True)
