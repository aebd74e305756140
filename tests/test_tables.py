"""Reading survey tables, and what the load queries write beside their result."""

from helpers import samples_frame

from solum.operators import load
from solum.operators.warehouse import Warehouse
from solum.plans import queries
from solum.sources.tables import read_table


def test_lab_columns_stored_as_numbers_are_kept(spark, scratch):
    rows = samples_frame(spark, [{"upload_id": 1, "line_no": 1, "texid": "a"}])
    rows.selectExpr("*", "2.5D as zinc", "cast(3 as int) as iron", "'1,5' as boron", "true as checked").write.parquet(f"{scratch}/soil_samples.parquet")
    read = read_table(spark, scratch, "soil_samples")
    assert read.select("zinc", "iron", "boron").first() == ("2.5", "3", "1,5")
    assert "checked" not in read.columns


def test_loads_of_layers_and_their_descriptors_log_what_they_refuse(spark, data_root, monkeypatch):
    logged = []
    monkeypatch.setattr(Warehouse, "log_rejects", lambda self, rejects: logged.append(rejects))
    folder = f"{data_root}/odd"
    assert queries.load_elements(spark, folder).count() and queries.load_element_descriptors(spark, folder).count()
    refused = load.validate_depths(read_table(spark, folder, "soil_samples")).where("reason is not null").count()
    assert logged[0].where("stage = 'element'").count() == refused > 0
    assert logged[1].where("stage = 'element_descriptor'").count() > 0
