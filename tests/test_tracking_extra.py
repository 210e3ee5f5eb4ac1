"""Parameter drift against SQL, and the approximate aggregates against exact ones."""

from __future__ import annotations

import math

import pytest

from isotherm.plans import monitoring as M
from tests.oracle import duckdb_frame


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_quantiles_within_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.handler: r for r in M.approx_latency_quantiles_job(spark, tables).collect()}
    durations = duckdb_frame(
        tables,
        "SELECT handler, (epoch_us(ts) - epoch_us(started_at)) / 1e6 AS d FROM "
        "(SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM request_log) WHERE rn = 1",
    )
    for handler, group in durations.groupby("handler"):
        values = sorted(group["d"].tolist())
        n = len(values)
        row = got[handler]
        assert row.n == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (handler, q, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_distinct_clients_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r.instance, r.day): r for r in M.approx_distinct_clients_job(spark, tables).collect()}
    exact = duckdb_frame(
        tables,
        "SELECT instance, CAST(ts AS DATE) AS day, count(DISTINCT request_id) AS requests, count(DISTINCT client_ip) AS clients "
        "FROM request_log GROUP BY ALL",
    )
    assert len(exact) == len(got)
    for r in exact.itertuples():
        g = got[(r.instance, r.day.date() if hasattr(r.day, "date") else r.day)]
        assert g.requests == r.requests
        assert abs(g.clients - r.clients) <= 0.05 * r.clients


def test_no_client_sketch_per_request(spark, sf001, capsys):
    M.approx_distinct_clients_job(spark, sf001).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    sketches = [n for n in nodes if "Functions" in n and "approx_count_distinct" in n]
    assert sketches
    assert not [n for n in sketches if "request_id" in next(line for line in n.splitlines() if line.startswith("Keys"))]
