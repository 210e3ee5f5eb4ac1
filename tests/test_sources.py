"""CSV exports: a round trip through CSV gives back the same series; bad dates raise or turn null."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from isotherm.sources import readings as rd
from isotherm.sources.tables import READINGS, read_csv, read_table


def test_csv_round_trip_with_declared_and_inferred_schema(spark, sf001):
    raw = read_table(spark, sf001, "readings").where(F.col("station_id").isin("S00000000", "S00000001"))
    raw = raw.where(F.col("datetime").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date("datetime", "yyyy-MM-dd").isNotNull())
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    raw.write.option("header", "true").csv(folder)
    declared = read_csv(spark, folder, READINGS)
    assert declared.schema == READINGS
    def rows(df):
        return sorted((r.station_id, r.day, repr(r.value)) for r in rd.extract_series(df, keys=["station_id"]).collect())

    assert rows(declared) == rows(raw)
    inferred = read_csv(spark, folder)
    assert dict(inferred.dtypes)["temp"] == "double"


def test_bad_date_raises_unless_lenient(spark):
    # A made-up export row with an impossible date.
    df = spark.createDataFrame([("2024-13-45", 20.0), ("2024-01-02", 21.0)], "datetime string, temp double")
    with pytest.raises(Exception):
        rd.extract_series(df).collect()
    rows = rd.extract_series(df, lenient=True).orderBy("value").collect()
    assert rows[0].day is None and str(rows[1].day) == "2024-01-02"
