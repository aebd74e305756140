"""A key that holds a third of all lines is worked on by many tasks, with broadcasts off."""

import pytest
from pyspark.sql import functions as F

from solum.operators import quality as Q
from solum.operators.prepare import parse_lab_values
from solum.schemas import PROPERTY_MAPPING, SOIL_SAMPLES

N_LINES = 240_000

SPLIT_SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture()
def split_small(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_SMALL}
    for k, v in SPLIT_SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines: every third belongs to upload 1, which repeats one sample id."""
    hot = F.col("id") % 3 == 0
    given = {
        "upload_id": F.when(hot, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long"),
        "line_no": F.col("id"),
        "texid": F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("S"), "id")),
        "soc": F.lit("n.d."),
    }
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SOIL_SAMPLES]
    return spark.range(0, N_LINES, 1, 16).select(columns)


@pytest.fixture(scope="module")
def mapping(spark):
    rows = [(u, "soc", "organic_carbon", "combustion", "g/kg") for u in range(1, 502)]
    return spark.createDataFrame(rows, PROPERTY_MAPPING)


@pytest.mark.parametrize("job", ["repeated ids", "non-numeric cells", "parsed cells"])
def test_hot_key_is_spread(spark, split_small, lines, mapping, job):
    if job == "repeated ids":
        out = Q.duplicate_sample_ids(lines, distinct_input=True).where("texid = 'HOT'")
    elif job == "non-numeric cells":
        out = Q.non_numeric_properties(lines, mapping, distinct_input=True).where("upload_id = 1")
    else:
        out = parse_lab_values(lines, mapping).where("upload_id = 1")
    tasks = out.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == N_LINES // 3
    assert max(t["count"] for t in tasks) < N_LINES // 3 / 3
