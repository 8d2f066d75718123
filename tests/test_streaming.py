"""Streaming upserts: resumable, idempotent, and equal to batch curation at the end."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from debtflow.plans import queries
from debtflow.sources.curation import curate_observations, quarantined_observations
from debtflow.sources.tables import read_table
from debtflow.streaming import upserts
from debtflow.streaming.upserts import read_current, read_quarantine, start_observation_upserts


def rows_of(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


@pytest.fixture(scope="module")
def feed(data_root: Path):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd tables")
    table = pq.read_table(folder / "observations.parquet")
    n = table.num_rows
    cut = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cut[i], cut[i + 1] - cut[i]) for i in range(3)]
    # The first part is delivered a second time at the end, as a re-sent file.
    parts.append(parts[0])
    return str(folder), parts


def test_stream_resumes_and_matches_batch_curation(spark, feed):
    folder, parts = feed
    run = tempfile.mkdtemp(prefix="upserts-test-")
    source, target, quarantine, checkpoint = (f"{run}/{d}" for d in ("source", "target", "quarantine", "ckpt"))
    os.makedirs(source)
    scenarios = read_table(spark, folder, "scenarios")
    catalog = read_table(spark, folder, "series_catalog")

    def run_stream():
        q = start_observation_upserts(
            spark, source, scenarios, catalog,
            target=target, quarantine=quarantine, checkpoint=checkpoint,
            max_files_per_trigger=1,
        )
        q.awaitTermination()

    for i in (0, 1):
        pq.write_table(parts[i], f"{source}/observations_{i}.parquet")
    run_stream()
    for i in (2, 3):
        pq.write_table(parts[i], f"{source}/observations_{i}.parquet")
    run_stream()

    # A crash after the last batch wrote its output but before it was committed:
    # the batch is replayed on restart and must leave the same table.
    commits = sorted(
        (p for p in Path(checkpoint, "stream", "commits").iterdir() if p.name.isdigit()),
        key=lambda p: int(p.name),
    )
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    run_stream()

    observations = spark.read.parquet(*[f"{source}/observations_{i}.parquet" for i in range(4)])
    key = ["entity", "scenario", "variable", "year", "value", "loaded_at", "obs_id"]
    expected = curate_observations(observations, scenarios, catalog)
    got = read_current(spark, target)
    assert got.count() == expected.count()
    assert rows_of(got, key) == rows_of(expected, key)

    qkey = ["obs_id", "reason", "entity", "scenario", "variable", "year"]
    assert rows_of(read_quarantine(spark, quarantine), qkey) == rows_of(
        quarantined_observations(observations, scenarios, catalog), qkey
    )


def test_stop_between_both_tables_loses_no_rows(spark, sf0001, monkeypatch, tmp_path):
    """A stop after the quarantine was written, then a restart that goes on in a compacted table."""
    source = tmp_path / "observations.parquet"
    source.mkdir()
    table = pq.read_table(f"{sf0001}/observations.parquet")
    scenarios, catalog = (read_table(spark, sf0001, name) for name in ("scenarios", "series_catalog"))

    def run_stream(target: str):
        start_observation_upserts(
            spark, str(source), scenarios, catalog, target, f"{tmp_path}/rejected", f"{tmp_path}/progress"
        ).awaitTermination()

    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), source / "part-0.parquet")
    run_stream(f"{tmp_path}/target")
    pq.write_table(table.slice(half), source / "part-1.parquet")

    def stopped(_):
        raise RuntimeError("stopped before the values were written")

    monkeypatch.setattr(upserts, "latest_revision", stopped)
    with pytest.raises(Exception, match="stopped before"):
        run_stream(f"{tmp_path}/target")
    monkeypatch.undo()
    upserts.compact(spark, f"{tmp_path}/target", f"{tmp_path}/compacted")
    run_stream(f"{tmp_path}/compacted")
    key = ["entity", "scenario", "variable", "year", "value", "loaded_at", "obs_id"]
    expected = curate_observations(read_table(spark, sf0001, "observations"), scenarios, catalog)
    assert rows_of(read_current(spark, f"{tmp_path}/compacted"), key) == rows_of(expected, key)
    rejected = quarantined_observations(read_table(spark, sf0001, "observations"), scenarios, catalog)
    assert read_quarantine(spark, f"{tmp_path}/rejected").count() == rejected.count()


def test_job_goes_on_in_a_new_session(spark, sf0001, tmp_path):
    """A new session has a new checkpoint folder below the shared one; the job still finds its progress."""
    context = spark.sparkContext
    before = context.getCheckpointDir().rpartition("/")[0]
    context.setCheckpointDir(str(tmp_path))
    try:
        first = queries.stream_observation_upserts(spark, sf0001).count()
        written = sorted(tmp_path.rglob("*.parquet"))
        context.setCheckpointDir(str(tmp_path))
        assert queries.stream_observation_upserts(spark, sf0001).count() == first
        assert sorted(tmp_path.rglob("*.parquet")) == written
    finally:
        context.setCheckpointDir(before)
    assert first == queries.curate_observations(spark, sf0001).count()
