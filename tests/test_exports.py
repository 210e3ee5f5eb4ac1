"""CSV exports: parsing, choice among records, rejects and a rerun; the prototype's training on them."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from isotherm.plans import series as S
from isotherm.plans import training as TR
from isotherm.session import work_path
from isotherm.sources.tables import read_table

# Made-up exports: other column orders, a byte-order mark, quoted commas, quotes and line breaks.
OLD = '﻿datetime,name,temp,description\r\n2023-01-01,"A, ""b""",1.5,"two\r\nlines, one day"\r\n\r\n2023-01-02,"A, ""b""",,x\r\n2023-01-01,"A, ""b""",2.5,x'
NEW = (
    'name,temp,datetime\n"A, ""b""",-3,2023-01-02\n,1,2023-01-03\nC,n/a,2023-01-03\nC,1e3,2023-01-04\nC,1,2023/01/03\nC,1,2023-02-30\n'
    'C,+.5,2023-01-05\nC,4\nC,4,2023-01-05,x\n"C",7,"2023-01-0'
)


def _files(spark, *rows):
    return spark.createDataFrame([(p, b, dt.datetime(2024, 1, day)) for p, b, day in rows], "file_path string, body string, arrived_at timestamp")


def _split(body):
    """Records of a CSV text, one character at a time."""
    records, fields, text, quoted, i = [], [], "", False, 0
    body = body.lstrip("﻿").replace("\r\n", "\n")
    while i < len(body):
        c = body[i]
        if quoted:
            if c == '"' and body[i + 1 : i + 2] == '"':
                text, i = text + c, i + 1
            elif c == '"':
                quoted = False
            else:
                text += c
        elif c == '"':
            quoted = True
        elif c == ",":
            fields, text = [*fields, text], ""
        elif c == "\n":
            records, fields, text = [*records, [*fields, text]], [], ""
        else:
            text += c
        i += 1
    records.append([*fields, text])
    return [r for r in records if r != [""]]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_a_direct_import(spark, request, folder):
    tables = request.getfixturevalue(folder)
    best, rejected = {}, 0
    for file in read_table(spark, tables, "csv_exports").collect():
        header, *records = _split(file.body)
        for fields in records:
            row = dict(zip(header, fields))
            try:
                assert len(fields) == len(header) and row["name"] and re.fullmatch(r"\d{4}-\d\d-\d\d", row["datetime"])
                day = dt.date.fromisoformat(row["datetime"])
                assert re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)|", row["temp"])
            except (AssertionError, ValueError):
                rejected += 1
                continue
            temp = float(row["temp"]) if row["temp"] else float("-inf")
            key = row["name"], day
            best[key] = max(best.get(key, (file.arrived_at, "", 0.0)), (file.arrived_at, file.file_path, temp))
    got = {(r.location, r.day): (r.file_path, r.value) for r in S.import_csv_exports_job(spark, tables).collect()}
    assert got == {k: (path, None if temp == float("-inf") else temp) for k, (_, path, temp) in best.items()}
    assert spark.read.parquet(work_path(spark, "import_csv_exports", "rejected")).count() == rejected


def test_prototype_scores_the_extract_with_its_stored_model(spark, sf001, tmp_path):
    configs = read_table(spark, sf001, "run_configs").withColumns({"hidden_size": F.lit(8), "epochs": F.lit(3)})
    configs.write.parquet(str(tmp_path / "run_configs.parquet"))
    read_table(spark, sf001, "csv_exports").write.parquet(str(tmp_path / "csv_exports.parquet"))
    rows = {(r.location, r.part): r for r in TR.train_prototype_job(spark, str(tmp_path)).collect()}
    places = {location for location, _ in rows}
    assert places and all((p, part) in rows for p in places for part in ("train", "test", "val"))
    extracts = spark.read.parquet(work_path(spark, "train_prototype", "last30days/series")).select("location").distinct().collect()
    assert {p for p, part in rows if part == "new"} == {r.location for r in extracts} & places != set()
    assert all(r.n_rows > 0 and abs(r.bias) - 1e-9 <= r.mae < 15 for r in rows.values())
    models = spark.read.parquet(work_path(spark, "train_prototype", "models")).collect()
    assert {m.series_id for m in models} == places
    assert all(m.config.n_steps == 5 and {(e.lo, e.hi) for e in m.scaler} == {(-1.0, 1.0)} and len(m.scaler) == 6 for m in models)
