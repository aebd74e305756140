"""Small builders for hand-made survey tables used by the tests."""

from __future__ import annotations

import datetime as dt

from solum.schemas import (
    HORIZON_DESCRIPTIONS,
    OBSERVATION_PHYS_CHEM,
    PLOT_DESCRIPTIONS,
    PROCEDURE_CATALOG,
    PROPERTY_MAPPING,
    SOIL_SAMPLES,
    SURVEY_UPLOADS,
    DESCRIPTOR_VOCABULARY,
)
from solum.sources.tables import SurveyTables

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def samples_frame(spark, rows: list[dict]):
    """Rows given as dicts of soil_samples columns; missing columns are null."""
    names = SOIL_SAMPLES.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, SOIL_SAMPLES)


def frame(spark, schema, rows: list[tuple]):
    return spark.createDataFrame(rows, schema)


# The test catalog: invented factors and bounds, not real soil-science values.
TEST_CATALOG = [
    (2, "ph_h2o", "acidity", "in_water", "pH", "Water suspension", "pH", "1", "0", "14"),
    (3, "ph_kcl", "acidity", "in_kcl", "pH", "KCl suspension", "pH", "1", "0", "14"),
    (4, "soc", "organic_carbon", "combustion", "g/kg", "Dry combustion", "g/kg;%", "1;10", "0", "1000"),
    (5, "clay", "clay_fraction", "pipette", "%", "Pipette", "%;g/kg", "1;0.1", "0", "100"),
    (6, "ec", "conductivity", "paste", "dS/m", "Open bound, one factor missing", "dS/m;mS/m", "1", "0", None),
]
TEST_OBSERVATIONS = [
    (1, "acidity", "in_water", 0.0, 14.0),
    (2, "acidity", "in_kcl", 0.0, 14.0),
    (3, "organic_carbon", "combustion", 0.0, 1000.0),
    (4, "clay_fraction", "pipette", 0.0, 100.0),
    (5, "conductivity", "paste", 0.0, None),
]


def upload_row(upload_id: int, received: dt.datetime, **contact) -> tuple:
    base = {
        "upload_id": upload_id,
        "file_name": f"survey_{upload_id}.csv",
        "received_at": received,
        "project_name": "Test Project",
        "plot_type": "TrialPit",
        "element_type": "Horizon",
        "contact_name": "Ana Surveyor",
        "email": "ana@example.org",
        "organization": "Test Lab",
    }
    base.update(contact)
    return tuple(base.get(n) for n in SURVEY_UPLOADS.fieldNames())


def survey(spark, samples: list[dict], uploads: list[tuple], mapping: list[tuple]) -> SurveyTables:
    return SurveyTables(
        samples=samples_frame(spark, samples),
        uploads=frame(spark, SURVEY_UPLOADS, uploads),
        mapping=frame(spark, PROPERTY_MAPPING, mapping),
        catalog=frame(spark, PROCEDURE_CATALOG, TEST_CATALOG),
        observations=frame(spark, OBSERVATION_PHYS_CHEM, TEST_OBSERVATIONS),
        vocabulary=frame(
            spark,
            DESCRIPTOR_VOCABULARY,
            [("plot", "Landuse", "crop"), ("plot", "Landuse", "forest"), ("element", "SoilTexture", "loam")],
        ),
        plot_descriptions=frame(spark, PLOT_DESCRIPTIONS, []),
        horizon_descriptions=frame(spark, HORIZON_DESCRIPTIONS, []),
    )
