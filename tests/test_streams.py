"""Streaming jobs: late files, a restart from the checkpoint, and batch equivalence."""

import os

import pytest
from pyspark.sql import functions as F

from solum.plans import queries as q
from solum.sources.tables import SurveyTables
from solum.plans import queries
from solum.streaming.arrivals import (
    read_sample_stream,
    run_plot_registry,
    run_upload_arrivals,
)
from solum.streaming.landing import load_stream


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return SurveyTables.read(spark, os.path.join(data_root, "sf0.001"))


def write_parts(samples, folder, parts):
    """Split the lines into files that arrive in turn; later parts hold the newest lines."""
    ranked = samples.withColumn("_part", (F.abs(F.xxhash64("upload_id", "line_no")) % parts))
    for p in range(parts):
        ranked.filter(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(
            os.path.join(folder, f"part={p}")
        )


def stream_in_two_runs(spark, tables, scratch, runner):
    src = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    write_parts(tables.samples, staged, 4)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    os.makedirs(src)
    for p in (0, 1):
        os.rename(os.path.join(staged, f"part={p}"), os.path.join(src, f"part={p}"))
    runner(spark, read_sample_stream(spark, src, max_files=1), tables.uploads, sink, ckpt)
    for p in (2, 3):
        os.rename(os.path.join(staged, f"part={p}"), os.path.join(src, f"part={p}"))
    # A new run restarts from the checkpoint and only reads the files it has not seen.
    return runner(spark, read_sample_stream(spark, src, max_files=1), tables.uploads, sink, ckpt)


def test_registry_matches_first_plot_lines(spark, tables, data_root, scratch):
    got = stream_in_two_runs(spark, tables, scratch, run_plot_registry)
    want = q.load_plots(spark, os.path.join(data_root, "sf0.001"))
    cols = ["plot_code", "site_code", "project_name", "longitude", "latitude", "upload_id"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_arrivals_count_each_line_once(spark, tables, scratch):
    got = {r.upload_id: r for r in stream_in_two_runs(spark, tables, scratch, run_upload_arrivals).collect()}
    pdf = tables.samples.select("upload_id", "line_no", "received_at").toPandas().drop_duplicates(["upload_id", "line_no"])
    up = {r.upload_id: r.received_at for r in tables.uploads.collect()}
    assert set(got) == set(pdf.upload_id)
    for uid, g in pdf.groupby("upload_id"):
        r = got[uid]
        assert r.n_lines == len(g)
        assert r.first_received_at == g.received_at.min().to_pydatetime().replace(tzinfo=None)
        assert r.last_received_at == g.received_at.max().to_pydatetime().replace(tzinfo=None)
        late = (g.received_at.dt.tz_localize(None) - up[uid]).dt.total_seconds() > 24 * 3600
        assert r.late_lines == int(late.sum())


def test_streams_read_a_table_stored_as_a_file_or_as_a_folder(spark, data_root, scratch):
    """Part files in a folder give the same registry and arrivals as one file."""
    one = os.path.join(data_root, "sf0.001")
    parts = os.path.join(scratch, "parts")
    os.makedirs(parts)
    os.symlink(os.path.join(one, "survey_uploads.parquet"), os.path.join(parts, "survey_uploads.parquet"))
    for name in os.listdir(one):
        if name not in ("survey_uploads.parquet", "soil_samples.parquet"):
            os.symlink(os.path.join(one, name), os.path.join(parts, name))
    samples = spark.read.parquet(os.path.join(one, "soil_samples.parquet"))
    samples.repartition(3).write.parquet(os.path.join(parts, "soil_samples.parquet"))
    for query in (queries.stream_plot_registry, queries.stream_upload_arrivals):
        rows = [sorted(map(str, query(spark, folder).collect())) for folder in (one, parts)]
        assert rows[0] and rows[0] == rows[1]


def test_streamed_load_equals_one_load(spark, tables, data_root, scratch):
    def load(spark, stream, uploads, sink, checkpoint):
        return load_stream(stream, tables, sink)

    warehouse = stream_in_two_runs(spark, tables, scratch, load)
    want = q.load_results(spark, os.path.join(data_root, "sf0.001"))
    got = warehouse.read("result_phys_chem").select(want.columns)
    assert want.count() > 0 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    stages = {r.stage for r in warehouse.read("rejects").select("stage").distinct().collect()}
    assert stages == {"plot", "element", "result"}

    # a batch that is replayed lands its lines again and changes nothing
    incoming = read_sample_stream(spark, os.path.join(scratch, "incoming", "part=1"))
    sink = os.path.join(scratch, "sink")
    os.rename(os.path.join(sink, "checkpoint"), os.path.join(sink, "earlier-checkpoint"))
    replayed = load_stream(incoming, tables, sink).read("result_phys_chem").select(want.columns)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, want.collect()))
