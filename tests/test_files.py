"""Raw file scans: sample CSVs in their own layout, messy catalogs and exported sheets.

All file contents are made up for the tests.
"""

import datetime as dt
import os

import pytest

from helpers import TEST_CATALOG, TEST_OBSERVATIONS
from solum.operators import harmonize as H
from solum.operators import quality as Q
from solum.operators.layout import Settings, SettingsError, detect_roles, map_columns, to_survey
from solum.operators.warehouse import Warehouse
from solum.schemas import OBSERVATION_PHYS_CHEM, PROCEDURE_CATALOG, PROPERTY_MAPPING
from solum.sources.files import REQUIRED_CATALOG_COLUMNS, read_catalogs, scan_catalog, scan_samples, without_placeholders

EDGE_CSV = """sample_id,lon,lat,top,bottom,date,profile_code,plot_code,ph,soc,clay
A1,10.5,45.1,0,20,2020,PR1,PL1,"6,5",1.2,250
A2,10.5,45.1,20,50,2021-03-04,PR1,PL1,7.0,0.8,300
B1,east,45.2,0,10,2020-01-01,PR2,PL2,6.0,1.0,100
B2,200,,0,10,2020-01-01,PR3,PL3,6.0,1.0,100
C1,11,46,top,10,2021-02-30,PR4,PL4,6.0,<0.1,100
C2,11,46,30,30,04/03/2021,PR5,PL4,15,1.0,100
D1,12,47,0,,,PRX,PL5,6.0,1.0,1200
D1,12,47,10,20,2020,PRX,,6.0,1.0,
E1,180,-90,-5,10,2020,PR6,PL6,14,0,1000
E2,180,-90,10,600,2020,PR6,PL6,0,1.0,100
"""


@pytest.fixture(scope="module")
def edge_survey(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="solum-csv-")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w") as fh:
        fh.write(EDGE_CSV)
    raw = scan_samples(spark, path)
    settings = Settings(
        date_column="date", profile_column="profile_code", plot_column="plot_code",
        received_at=dt.datetime(2024, 1, 1),
    )
    mapping = spark.createDataFrame(
        [
            (0, "ph_h2o", "acidity", "in_water", "pH"),
            (0, "soc", "organic_carbon", "combustion", "%"),
            (0, "clay", "clay_fraction", "pipette", "g/kg"),
        ],
        PROPERTY_MAPPING,
    )
    return to_survey(
        spark, raw, settings, mapping,
        spark.createDataFrame(TEST_CATALOG, PROCEDURE_CATALOG),
        spark.createDataFrame(TEST_OBSERVATIONS, OBSERVATION_PHYS_CHEM),
        roles={"texid": "sample_id"},
        properties={"ph": "ph_h2o", "soc": "soc", "clay": "clay"},
    )


def test_csv_rows_keep_file_order(edge_survey):
    got = [(r.line_no, r.texid) for r in edge_survey.samples.orderBy("line_no").collect()]
    assert got == [(i + 1, line.split(",")[0]) for i, line in enumerate(EDGE_CSV.splitlines()[1:])]


def test_checks_on_a_raw_file(edge_survey):
    def lines(df):
        return sorted(r.line_no for r in df.collect())

    s = edge_survey.samples
    assert lines(Q.non_numeric_coords(s)) == [3]
    assert lines(Q.inconsistent_plot_codes(s)) == [7, 8]
    assert lines(Q.invalid_dates(s)) == [5, 6]
    oor = Q.out_of_range_values(s, edge_survey.mapping, edge_survey.catalog).collect()
    assert sorted((r.line_no, r.soil_property) for r in oor) == [(6, "ph_h2o"), (7, "clay")]


def test_raw_file_harmonizes(edge_survey):
    t = edge_survey
    bundle = H.harmonize(t.samples, t.uploads, t.mapping, t.catalog)
    spec = {r.line_no: r for r in bundle.specimen.collect()}
    assert spec[1].ph_h2o == 6.5 and spec[1].clay == pytest.approx(25.0) and spec[1].soc == pytest.approx(12.0)
    elements = {r.line_no: r.order_element for r in bundle.element.collect()}
    assert elements[1] == 1 and elements[2] == 2 and elements[10] == 2
    assert bundle.plot.count() == 8


def test_roles_must_be_distinct_and_present():
    with pytest.raises(SettingsError):
        detect_roles(["sample_id", "lon", "lat", "top", "bottom"])
    with pytest.raises(SettingsError):
        detect_roles(["texid", "lon", "lat", "top"], {"bottom": "top"})
    assert detect_roles(["texid", "Longitude", "y", "from", "to"]) == {
        "texid": "texid", "lon": "Longitude", "lat": "y", "top": "from", "bottom": "to"
    }


def test_messy_catalog(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    text = (
        "soil_property;property_phys_chem_id;procedure_phys_chem_id;unit_of_measure_id;definition;"
        "common_input_units;conversion_factors;value_min;value_max;\n"
        'soc; organic_carbon ;combustion;g/kg;Dry combustion à 900 °C;"g/kg;%";"1;10";0;1000;\n'
        "\n"
        "clay;clay_fraction;pipette;%;Pipette;NA;NA;0\n"
    )
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = scan_catalog(spark, path).orderBy("catalog_line").collect()
    assert [r.property_phys_chem_id for r in rows] == [" organic_carbon ", "clay_fraction"]
    assert rows[0].definition == "Dry combustion à 900 °C"
    assert rows[0].common_input_units == "g/kg;%" and rows[1].common_input_units is None
    assert rows[1].value_max is None


def test_exported_sheets_become_one_table(spark, scratch):
    for name, text in (("a", 'texid,lon,ph\nA1,10.5,"6,5"\nA2,,7\n'), ("b", "texid,lon,ph\nB1,11,\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as fh:
            fh.write(text)
    rows = scan_samples(spark, os.path.join(scratch, "*.csv")).collect()
    got = sorted((r.row_in_input, r.texid, r.lon, r.ph) for r in rows)
    assert got == [(1, "A1", "10.5", "6,5"), (2, "A2", None, "7"), (3, "B1", "11", None)]
    with pytest.raises(ValueError, match="use CSV"):
        scan_samples(spark, os.path.join(scratch, "*.xlsx"))


def test_quoted_line_breaks_and_leftover_columns(spark, scratch):
    """A note with a line break stays one row; ``X`` beside ``lon`` is no conflict."""
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w") as f:
        f.write('texid,X,lon,lat,top,bottom,clay,notes\na,1,2.5,50,0,10,12,"two\nlines"\nb,2,2.6,51,0,10,13,\n')
    raw = scan_samples(spark, path)
    assert raw.count() == 2
    roles = {"texid": "texid", "lon": "X", "lat": "lat", "top": "top", "bottom": "bottom"}
    assert [r.lon for r in map_columns(raw, roles).orderBy("texid").collect()] == ["1", "2"]


def test_constant_date_must_be_one_that_lines_parse():
    with pytest.raises(SettingsError):
        Settings(date="20240101").check()
    Settings(date="2024-01-01").check()


def test_any_property_of_a_file_without_codes_is_stored(spark, scratch):
    """Lab columns beyond the usual ones, and lines without plot and profile codes, reach the results."""
    path = os.path.join(scratch, "plain.csv")
    with open(path, "w") as fh:  # made-up survey
        fh.write("texid,lon,lat,top,bottom,bulk_density,Mg\nA1,10,45,0,20,1.3,5\nA2,10,45,20,40,1.4,6\nB1,11,46,0,10,1.5,7\n")
    units = {"bulk_density": ("density", "core", "kg/dm3"), "Mg": ("magnesium", "extract", "cmol/kg")}
    catalog = [(i, c, *ids, "Made up", ids[2], "1", None, None) for i, (c, ids) in enumerate(units.items(), 2)]
    tables = to_survey(
        spark, scan_samples(spark, path), Settings(received_at=dt.datetime(2024, 1, 1)),
        spark.createDataFrame([(0, c, *ids) for c, ids in units.items()], PROPERTY_MAPPING),
        spark.createDataFrame(catalog, PROCEDURE_CATALOG),
        spark.createDataFrame([(1, "density", "core", None, None), (2, "magnesium", "extract", None, None)], OBSERVATION_PHYS_CHEM),
    )
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    warehouse.load(tables)
    got = {(r.specimen_code, r.observation_phys_chem_id): r.value for r in warehouse.read("result_phys_chem").collect()}
    assert got == {("A1", 1): 1.3, ("A2", 1): 1.4, ("B1", 1): 1.5, ("A1", 2): 5.0, ("A2", 2): 6.0, ("B1", 2): 7.0}
    assert warehouse.read("plot").count() == 2


def test_catalogs_of_mixed_encodings(spark, scratch):
    header = "definition;soil_property;property_phys_chem_id;procedure_phys_chem_id;unit_of_measure_id;;\n\n"
    other = "unit_of_measure_id;procedure_phys_chem_id;property_phys_chem_id;definition\r\n"
    texts = {
        "lab=1/a.txt": (header + 'Méthode "A";a; p ;NA;%;;\n"B; ""été""\nsuite";b;p;q\n;;;\n').encode("latin-1"),
        "lab=2/b.txt": ("\ufeff" + other + "g/kg;q;p;Méthode Ω\r\n").encode(),
    }
    for name, content in texts.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)))
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(content)
    columns = ["lab", "catalog_line", "definition", "soil_property", *REQUIRED_CATALOG_COLUMNS[:3]]
    rows = without_placeholders(read_catalogs(spark, scratch)).select(columns).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 'Méthode "A"', "a", "p", None, "%"),
        (1, 2, 'B; "été"\nsuite', "b", "p", "q", None),
        (2, 1, "Méthode Ω", None, "p", "q", "g/kg"),
    ]


def test_catalog_without_units_is_refused(spark, scratch):
    with open(os.path.join(scratch, "c.csv"), "w") as fh:
        fh.write("definition;property_phys_chem_id;procedure_phys_chem_id\nA;p;q\n")
    with pytest.raises(Exception, match="lacks unit_of_measure_id"):
        read_catalogs(spark, scratch).collect()
