"""Helpers for loading test tables into pandas and comparing results."""

import os
from functools import cached_property

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.sources.tables import SCHEMAS
from tests import brute_force


def data_folder(name):
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def to_pandas(df):
    return df.toArrow().to_pandas(
        date_as_object=False, coerce_temporal_nanoseconds=True
    )


def from_pandas(spark, pdf):
    """Convert a pandas DataFrame to Spark, keeping timestamps timezone-naive and mapping NaN to NULL."""
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def as_series(spark, *series):
    """Build a DataFrame with one packed row per series, keyed 0, 1, 2, ..."""
    rows = [
        (key, 0, len(values), [float(value) for value in values])
        for key, values in enumerate(series)
    ]
    return spark.createDataFrame(
        rows, "key long, start long, n int, values array<double>"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_test_tables(spark, folder, **pdfs):
    """Write the given pandas DataFrames to ``folder`` as Parquet and return a ``Tables`` accessor."""
    folder.mkdir(exist_ok=True)
    for name, pdf in pdfs.items():
        output_pdf = pdf.assign(
            **{column: pdf[column].dt.date for column in pdf.select_dtypes("datetime")}
        )
        output_pdf.to_parquet(folder / f"{name}.parquet", index=False)
    return Tables(spark, str(folder))


class Tables:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def run(self, job, **options):
        return to_pandas(job(self.spark, self.folder, **options))

    def __getitem__(self, name):
        """Read a table into pandas, replacing non-finite values with NaN."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        pdf = table.to_pandas(
            date_as_object=False, coerce_temporal_nanoseconds=True, ignore_metadata=True
        )
        float_pdf = pdf.select_dtypes("float")
        return pdf.assign(**float_pdf.where(np.isfinite(float_pdf)))

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            table = connection.sql(statement).to_arrow_table()
        return table.to_pandas(date_as_object=False, coerce_temporal_nanoseconds=True)

    @cached_property
    def monthly(self):
        return brute_force.resample_by_key(
            self["monthly_series"], "series_id", "month_date", "amount", "MS"
        )

    @cached_property
    def births(self):
        return brute_force.resample_by_key(
            self["daily_births"], "district_id", "birth_date", "births", "D"
        )

    @cached_property
    def weekly(self):
        return brute_force.resample_by_key(
            self["search_interest"], "keyword", "week_date", "interest", "W"
        )

    @cached_property
    def readings(self):
        valid_pdf = (
            self["traffic_counts"]
            .dropna(subset=["counted_at", "vehicles"])
            .drop_duplicates("reading_id")
        )
        return valid_pdf.sort_values(
            ["site_id", "counted_at", "reading_id"], ignore_index=True
        )

    @cached_property
    def cells(self):
        return brute_force.export_cells(self["interest_exports"])


def assert_rows(actual, expected, key=None, atol=1e-9, rtol=1e-9):
    """Assert rows match in any order. ``expected`` is a DataFrame with the same columns, or tuples in column order."""
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    if actual.empty:
        return
    array_cols = [
        name
        for name in actual
        if actual[name].map(lambda cell: isinstance(cell, np.ndarray)).any()
    ]
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    key = (
        key
        or [name for name in actual if name not in array_cols + float_cols] + float_cols
    )
    actual, expected = (
        pdf.sort_values(key, ignore_index=True) for pdf in (actual, expected)
    )
    for name in actual:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name].astype(float), rtol, atol, err_msg=name
            )
        else:
            assert _normalise_column(actual[name]) == _normalise_column(
                expected[name]
            ), name


def _normalise_column(column):
    return [
        (
            list(cell)
            if isinstance(cell, np.ndarray | list)
            else None if pd.isna(cell) else cell
        )
        for cell in column
    ]
