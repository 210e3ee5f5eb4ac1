"""Incremental curation: merged batches equal a full rebuild; merging again changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from isotherm.sources import curation
from isotherm.sources import readings as rd
from isotherm.sources.tables import read_table

START = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def _key_rows(df):
    return sorted((r.station_id, r.day, repr(r.temp), r.ingested_at) for r in df.select("station_id", "day", "temp", "ingested_at").collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_equals_full_rebuild_and_is_idempotent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw, stations = read_table(spark, tables, "readings"), read_table(spark, tables, "stations")
    target = os.path.join(tempfile.mkdtemp(prefix="curated-"), "target")
    merged = curation.upsert_daily_readings(spark, raw, stations, target, START, batch_months=2)
    full = rd.curated_readings(raw, stations)
    assert _key_rows(merged) == _key_rows(full)
    again = curation.upsert_daily_readings(spark, raw, stations, target, START, batch_months=2)
    assert _key_rows(again) == _key_rows(full)


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    raw, stations = read_table(spark, sf001, "readings"), read_table(spark, sf001, "stations")
    base = rd.curated_readings(raw.where("ingested_at < '2023-01-01'"), stations)
    batch = rd.valid_readings(raw.where("ingested_at >= '2023-01-01'"), stations, rd.MEASURES + ["ingested_at"])
    once = curation.merge_batch(base, batch)
    twice = curation.merge_batch(once, batch)
    assert _key_rows(once) == _key_rows(twice)


def test_readings_delivered_after_a_run_are_merged(spark, sf001):
    raw, stations = read_table(spark, sf001, "readings"), read_table(spark, sf001, "stations")
    target = os.path.join(tempfile.mkdtemp(prefix="curated-"), "target")
    delivered = raw.where("ingested_at < '2023-10-11'")
    curation.upsert_daily_readings(spark, delivered, stations, target, START, batch_months=6)
    merged = curation.upsert_daily_readings(spark, raw, stations, target, START, batch_months=6)
    assert _key_rows(merged) == _key_rows(rd.curated_readings(raw, stations))


def test_a_new_stream_goes_on_from_the_existing_table(spark, sf001):
    raw, stations = read_table(spark, sf001, "readings"), read_table(spark, sf001, "stations")
    target = os.path.join(tempfile.mkdtemp(prefix="curated-"), "target")
    for part in ("ingested_at < '2022-06-01'", "ingested_at >= '2022-06-01'", "ingested_at >= '2023-11-01'"):
        batch = rd.valid_readings(raw.where(part), stations, rd.MEASURES + ["ingested_at"])
        curation.merge_micro_batch(spark, target, batch)
    assert _key_rows(curation.CuratedTable(spark, target).current()) == _key_rows(rd.curated_readings(raw, stations))
