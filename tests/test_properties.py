"""Property tests on small generated inputs, against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from isotherm.operators import features

SERIES_SCHEMA = "station_id string, day date, value double"
BASE = dt.date(2024, 1, 1)



values = st.one_of(st.none(), st.just(float("nan")), st.floats(-40, 50, allow_nan=False).map(lambda x: round(x, 1)))


@st.composite
def series_rows(draw):
    rows = []
    for station in ["S1", "S2", "S3"][: draw(st.integers(1, 3))]:
        days = sorted(draw(st.sets(st.integers(0, 40), min_size=0, max_size=20)))
        rows += [(station, BASE + dt.timedelta(days=d), draw(values)) for d in days]
    return rows


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=12, deadline=None)
@given(series_rows(), st.randoms())
def test_lags_equal_brute_force_in_any_input_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    got = {(r.station_id, r.day): r for r in features.lag_features(spark.createDataFrame(shuffled, SERIES_SCHEMA), n=3).collect()}
    assert len(got) == len(rows)
    by_station = {}
    for s, d, v in rows:
        by_station.setdefault(s, []).append((d, v))
    for s, pts in by_station.items():
        pts.sort()
        for i, (d, v) in enumerate(pts):
            r = got[(s, d)]
            for k in range(1, 4):
                want = pts[i - k][1] if i - k >= 0 else None
                assert _same(r[f"lag_{k}"], want)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=3), st.sampled_from([(0.7, 0.85), (0.9, 0.95), (0.9, 0.99)]))
def test_splits_are_ordered_disjoint_and_complete(spark, sizes, fractions):
    rows = [(f"S{i}", BASE + dt.timedelta(days=d), 1.0) for i, n in enumerate(sizes) for d in range(n)]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    out = features.chrono_split(df, ["station_id"], "day", *fractions).collect()
    assert len(out) == len(rows)
    for i, n in enumerate(sizes):
        mine = sorted((r.day, r.split, r.idx) for r in out if r.station_id == f"S{i}")
        labels = [s for _, s, _ in mine]
        order = {"train": 0, "test": 1, "val": 2}
        assert [order[s] for s in labels] == sorted(order[s] for s in labels)
        assert labels.count("train") == math.floor(fractions[0] * n)
        assert labels.count("train") + labels.count("test") == math.floor(fractions[1] * n)
        assert [idx for _, _, idx in mine] == list(range(n))


_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)(e[+-]?[0-9]+)?$", re.I)
_SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)


def _plain_python_parse(text, n=7):
    tokens = [t.strip() for t in text.split(",")]
    if any(not (_NUM.match(t) or _SPECIAL.match(t)) for t in tokens):
        return len(tokens), None, "non_numeric"
    vals = [float(t) for t in tokens]
    if any(math.isnan(v) or math.isinf(v) for v in vals):
        return len(tokens), vals, "non_finite"
    return len(tokens), vals, ("wrong_length" if len(tokens) != n else None)


# Request texts made up for the test, mixing valid readings with the kinds of dirt seen in requests.
TOKENS = ["24", "26.5", " 25", "23 ", "+1.5", "-2.5", ".5", "2.5e1", "1E-2", "nan", "-nan", "+NaN", "Inf", "-infinity", "", "x", "n/a", "1d", "1.", "−2.5", "\t30"]




def test_shuffled_batches_are_a_seeded_partition_independent_permutation(spark):
    rows = [("S1", BASE + dt.timedelta(days=d), float(d)) for d in range(150)]
    df = features.chrono_split(spark.createDataFrame(rows, SERIES_SCHEMA), ["station_id"], "day", 0.7, 0.85)

    def batches(frame, seed, epoch):
        out = features.assign_batches(frame, 16, ["station_id"], shuffle_seed=seed, epoch=epoch)
        return {r.day: (r.split, r.batch) for r in out.collect()}

    a = batches(df, 5, 0)
    assert a == batches(df.repartition(7), 5, 0)
    assert a != batches(df, 5, 1)
    for split in ("train", "test", "val"):
        sizes = {}
        for s, b in a.values():
            if s == split:
                sizes[b] = sizes.get(b, 0) + 1
        full = sorted(sizes.values(), reverse=True)
        assert all(x == 16 for x in full[:-1]) and 0 < full[-1] <= 16
