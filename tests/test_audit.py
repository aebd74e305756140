"""Audits checked against brute force on small tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from solum.operators import audit as A
from solum.plans import queries as q
from solum.sources.tables import SurveyTables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return SurveyTables.read(spark, os.path.join(data_root, "odd"))


def test_resent_uploads_match_brute_force(spark, odd):
    # Make up re-sends: copy two uploads under new ids received later, one of
    # them with a single changed cell, which must not count as a re-send.
    ups = odd.uploads.orderBy("received_at").limit(2).collect()
    a, b = ups[0].upload_id, ups[1].upload_id
    later = dt.datetime(2030, 1, 1)
    copy_a = odd.samples.filter(F.col("upload_id") == a).withColumn("upload_id", F.lit(900001).cast("long"))
    copy_b = odd.samples.filter(F.col("upload_id") == b).withColumn("upload_id", F.lit(900002).cast("long"))
    copy_b = copy_b.withColumn(
        "soc", F.when(F.col("line_no") == F.lit(1), F.lit("changed")).otherwise(F.col("soc"))
    )
    samples = odd.samples.unionByName(copy_a).unionByName(copy_b)
    extra = spark.createDataFrame(
        [(900001, later), (900002, later)], "upload_id long, received_at timestamp"
    )
    uploads = odd.uploads.unionByName(extra, allowMissingColumns=True)
    got = sorted(tuple(r) for r in A.resent_uploads(samples, uploads).collect())

    pdf = samples.drop("received_at").toPandas().drop_duplicates(["upload_id", "line_no"])
    order = {r.upload_id: (r.received_at, r.upload_id) for r in uploads.collect()}
    content = {}
    for uid, g in pdf.groupby("upload_id"):
        content[uid] = frozenset(
            tuple(None if v != v else v for v in row) for row in g.drop(columns="upload_id").itertuples(index=False)
        )
    want = []
    for uid, c in content.items():
        earlier = [v for v, cv in content.items() if cv == c and order[v] < order[uid]]
        if earlier:
            want.append((uid, min(earlier, key=lambda v: order[v])))
    assert got == sorted(want)
    assert (900001, a) in got and all(u != 900002 for u, _ in got)


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = q.approx_property_quantiles(spark, data_dir).collect()
    values = (
        q.load_results(spark, data_dir)
        .join(SurveyTables.read(spark, data_dir).observations, "observation_phys_chem_id")
        .select("property_phys_chem_id", "value")
        .toPandas()
    )
    assert got
    for r in got:
        v = sorted(values[values.property_phys_chem_id == r.property_phys_chem_id]["value"])
        assert r.n_values == len(v)
        for qv, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - qv * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_distinct_specimens_of_small_sites_are_exact(spark):
    sites = spark.range(3000).selectExpr("id as site", "explode(sequence(1, 5 + id % 16)) as n")
    lines = sites.selectExpr(
        "site as upload_id", "n as line_no", "concat('S', site) as site_code", "concat(site, '-', n) as texid"
    )
    got = A.approx_distinct_specimens_per_site(lines)
    assert got.count() == 3000 and got.where("approx_specimens <> n_lines").count() == 0


def test_distinct_specimens_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.site_code: (r.n_lines, r.approx_specimens) for r in q.approx_distinct_specimens_per_site(spark, data_dir).collect()}
    path = os.path.join(data_dir, "soil_samples.parquet")
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    exact = duckdb.sql(
        f"""SELECT trim(site_code, {ws}) s, count(*) n,
                   count(DISTINCT CASE WHEN trim(texid, {ws}) <> '' THEN trim(texid, {ws}) END) d
            FROM (SELECT DISTINCT upload_id, line_no, site_code, texid FROM read_parquet('{path}'))
            WHERE trim(site_code, {ws}) <> '' GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for site, n, d in exact:
        assert got[site][0] == n
        assert abs(got[site][1] - d) <= round(0.05 * d)


def test_unresolved_units_flags_unknown_spelling(spark):
    from helpers import T0, survey, upload_row

    # A made-up upload whose soc unit is an unknown spelling and clay unit is known.
    rows = [
        dict(upload_id=7, line_no=i, received_at=T0, texid=f"S{i}", soc=v, clay="30")
        for i, v in enumerate(["1.5", " ", None, "2"], 1)
    ]
    t = survey(
        spark,
        rows,
        [upload_row(7, T0)],
        [(7, "soc", "organic_carbon", "combustion", "G/KG "), (7, "clay", "clay_fraction", "pipette", "g/kg")],
    )
    got = A.unresolved_units(t.samples, t.mapping, t.catalog).collect()
    assert [(r.source_column, r.unit_of_measure_id, r.reference_unit, r.n_cells) for r in got] == [
        ("soc", "G/KG ", "g/kg", 2)
    ]


def test_layer_gaps_and_overlaps(spark):
    elements = spark.createDataFrame(
        [("P1", 1, 0.0, 10.0), ("P1", 2, 12.0, 20.0), ("P1", 3, 18.0, 30.0), ("P2", 1, 0.0, 5.0), ("P2", 2, 5.0, 9.0)],
        "profile_code string, order_element long, upper_depth double, lower_depth double",
    )
    got = sorted((r.profile_code, r.order_element, r.kind, r.size_cm) for r in A.profile_layer_gaps(elements).collect())
    assert got == [("P1", 2, "gap", 2.0), ("P1", 3, "overlap", 2.0)]
