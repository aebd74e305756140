"""Scans of raw uploads: headed sample CSVs and ``;`` procedure catalogs.

Every scan keeps text as text and numbers rows in file order on the scan
itself, from the file path, the split's start and the row's place in the
split, so the order survives any later shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.functions import trim_ws
from solum.operators.lines import dense_index

SAMPLE_FILE_TYPES = {".csv", ".txt"}


def number_rows(raw: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Add ``row_in_input``, the 1-based position of each row.

    With ``order_by`` the caller's columns give the order. Otherwise the order
    is taken on the scan: file path, split start and the row's position in its
    split. Call it directly on a file scan, before any shuffle.
    """
    if order_by:
        return dense_index(raw, order_by, "row_in_input")
    tagged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return dense_index(tagged, ["_file", "_block", "_pos"], "row_in_input").drop(
        "_file", "_block", "_pos"
    )


def scan_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read headed sample CSVs with every cell as text, numbered in file order.

    A quoted cell may hold line breaks. Column names are kept verbatim; ``NA`` and empty cells are null. Files of
    another type are refused; sheets of a workbook are read from their CSV exports.
    """
    ext = os.path.splitext(path.rstrip("/*"))[1].lower()
    if ext and ext not in SAMPLE_FILE_TYPES:
        raise ValueError(f"unsupported sample file type {ext!r}; use CSV")
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )
    return number_rows(raw)


CATALOG_TEXT_COLUMNS = [
    "soil_property",
    "property_phys_chem_id",
    "procedure_phys_chem_id",
    "unit_of_measure_id",
    "definition",
    "common_input_units",
    "conversion_factors",
    "value_min",
    "value_max",
]


# A catalog is of no use without these.
REQUIRED_CATALOG_COLUMNS = ["property_phys_chem_id", "procedure_phys_chem_id", "unit_of_measure_id", "definition"]

# One cell, quoted or bare; a quoted cell may hold separators, line breaks and doubled quotes.
CELL = r'(?:"(?:[^"]++|"")*+"[^;\r\n]*+|[^;\r\n]*+)'
RECORD = f"(?:{CELL};)*+{CELL}"
BLANK_RECORD = r"^[;\s]*\z"


def _cells(record: Column) -> Column:
    """The cells of one ``;``-separated record, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({CELL})"), F.lit(1))
    inner = lambda c: F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda c: F.when(c.rlike(r'(?s)^".*"\z'), inner(c)).otherwise(c))


def read_catalogs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all ``;``-separated procedure catalogs under ``path``, each file in its own encoding.

    A file that is not valid UTF-8 is read as Latin-1, whatever the others are.
    Columns are found by each file's own header, so their order may differ.
    Blank lines and unnamed columns are ignored, missing last cells and empty
    cells are null, and all other text is kept as written. ``catalog_line``
    counts the lines of a file from 1, without header and blank lines. Folder
    names like ``laboratory=7`` become columns. A catalog without a property,
    procedure, unit or definition column is refused: the job fails and names
    the file. A catalog is read whole by one task.
    """
    files = spark.read.format("binaryFile").load(path)
    folders = [c for c in files.columns if c not in ("path", "modificationTime", "length", "content")]
    as_utf8 = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode("content", "ISO-8859-1"))
    text = F.regexp_replace(text, "^\ufeff", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: ~r.rlike(BLANK_RECORD))
    names = F.transform(_cells(F.get("records", F.lit(0))), F.btrim)
    missing = F.array_except(F.array(*map(F.lit, REQUIRED_CATALOG_COLUMNS)), F.coalesce("names", F.array().cast("array<string>")))
    refused = F.raise_error(F.concat(F.lit("catalog "), "path", F.lit(" lacks "), F.array_join(missing, ", ")))
    lines = (
        files.select("path", *folders, records.alias("records"))
        .withColumn("names", names)
        .withColumn("names", F.when(F.size(missing) == 0, F.col("names")).otherwise(refused))
        .select("path", *folders, "names", F.posexplode("records").alias("catalog_line", "record"))
        .where("catalog_line > 0 and names is not null")
        .withColumn("cells", _cells(F.col("record")))
    )
    cell = lambda name: F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
    return lines.select(
        *folders,
        F.col("path").alias("catalog_file"),
        F.col("catalog_line").cast("long").alias("catalog_line"),
        *[F.when(cell(c) != "", cell(c)).alias(c) for c in CATALOG_TEXT_COLUMNS],
    )


def without_placeholders(catalogs: DataFrame) -> DataFrame:
    """Trim all texts but the definition; what is then blank or ``NA`` is null."""
    kept = {c: trim_ws(c) for c in CATALOG_TEXT_COLUMNS if c != "definition"}
    return catalogs.withColumns({c: F.when(~text.isin("", "NA"), text) for c, text in kept.items()})


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more procedure catalogs into the catalog table, see :func:`read_catalogs`.

    ``NA`` cells are null. ``catalog_line`` numbers the lines of all files in
    order of their paths, from 2, since the header is line 1.
    """
    numbered = dense_index(read_catalogs(spark, path), ["catalog_file", "catalog_line"], "_line")
    cells = [F.when(F.col(c) != "NA", F.col(c)).alias(c) for c in CATALOG_TEXT_COLUMNS]
    return numbered.select((F.col("_line") + 1).alias("catalog_line"), *cells)
