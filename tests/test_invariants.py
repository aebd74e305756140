"""Invariants that must hold whatever the data or its partitioning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solum.operators import harmonize as H
from solum.operators.lines import dense_index, dense_index_within, lines_in_file_order
from solum.sources.tables import SurveyTables


@settings(max_examples=6, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 5), st.integers(-50, 50)), min_size=0, max_size=60, unique=True),
    parts=st.integers(1, 7),
)
def test_dense_numbering_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame(keys, "g long, o long").repartition(parts)
    got = {(r.g, r.o): r.n for r in dense_index(df, ["g", "o"], "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    within = {(r.g, r.o): r.k for r in dense_index_within(df, ["g"], ["o"], "k").collect()}
    for g in {k[0] for k in keys}:
        members = sorted(o for gg, o in keys if gg == g)
        assert [within[(g, o)] for o in members] == list(range(1, len(members) + 1))


def test_layers_and_orders_cover_every_line(spark, data_root):
    t = SurveyTables.read(spark, os.path.join(data_root, "odd"))
    distinct = t.samples.select("upload_id", "line_no").distinct().count()
    plots = H.derive_plots(t.samples, t.uploads)
    assert plots.agg(F.sum("n_layers")).first()[0] == distinct
    elements = H.derive_elements(t.samples, t.uploads)
    bad = (
        elements.groupBy("upload_id", "profile_code")
        .agg(F.count("*").alias("n"), F.min("order_element").alias("lo"), F.max("order_element").alias("hi"),
             F.countDistinct("order_element").alias("d"))
        .filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    )
    assert bad.count() == 0
    per_upload = plots.groupBy("upload_id").agg(F.max("plot_index").alias("m"), F.count("*").alias("n"))
    assert per_upload.filter(F.col("m") != F.col("n")).count() == 0


def test_file_order_goes_on_over_blocks_of_lines(spark):
    rows = [(1 + n % 2, n, None if n % 3 == 0 else f"P{n % 5}") for n in range(1, 60)]
    lines = spark.createDataFrame(rows + rows[:9], "upload_id long, line_no long, profile_code string")
    found = {r[:3]: r.place for r in lines_in_file_order(lines, ["profile_code"], "place", block_bits=3).collect()}
    assert found == {(u, n, p): sum((u, p) == (v, q) and m <= n for v, m, q in rows) for u, n, p in rows}
