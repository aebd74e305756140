"""Audits of uploads and stored values: collisions, re-sends, detection limits, spreads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.functions import non_blank, trim_spaces, trim_ws
from solum.operators.lines import (
    LINE_KEY,
    dense_index_within,
    distinct_lines,
    first_by,
    upload_order,
)
from solum.operators.load import depth_reason
from solum.operators.prepare import mapped_columns, measured_lines, property_cells, resolve_mapping
from solum.schemas import SOIL_SAMPLES
from solum.session import staged


def plot_code_collisions(lines: DataFrame) -> DataFrame:
    """Plot codes that different uploads place at different positions.

    ``lines`` are plot lines. Each upload's position for a code is that of its
    first line by line number; a code is reported when two or more uploads use
    it and their positions are not all equal.
    """
    per_upload = (
        lines.groupBy("plot_code", "upload_id")
        .agg(first_by(["line_no"], ["longitude", "latitude"]))
        .select("plot_code", "upload_id", "first.longitude", "first.latitude")
    )
    positions = per_upload.groupBy("plot_code", "longitude", "latitude").agg(
        F.count("*").alias("_uploads")
    )
    return (
        positions.groupBy("plot_code")
        .agg(F.sum("_uploads").cast("long").alias("n_uploads"), F.count("*").alias("n_positions"))
        .filter((F.col("n_uploads") >= 2) & (F.col("n_positions") >= 2))
    )


CONTENT_COLUMNS = [f.name for f in SOIL_SAMPLES.fields if f.name not in ("upload_id", "received_at")]


def line_digest() -> F.Column:
    """SHA-256 of a line's content, in which null differs from any text and no cell runs into the next."""
    cells = [F.col(c).cast("string") for c in CONTENT_COLUMNS]
    framed = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in cells]
    return F.unhex(F.sha2(F.concat(*framed), 256))


def resent_uploads(samples: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploads whose set of distinct lines equals that of an earlier upload.

    Lines are told apart by the SHA-256 of their content, so only digests are
    shuffled. Each upload gets an order-free fingerprint of its lines (line count
    and two independent sums of 64-bit hashes). Uploads sharing a fingerprint are
    candidates; each is compared line by line with the earliest upload of its
    group only, so the work stays linear in the lines however many copies exist.
    """
    lines = staged(samples.select("upload_id", line_digest().alias("line")).distinct(), "line-digests")
    prints = lines.groupBy("upload_id").agg(
        F.count("*").alias("_n"),
        *[F.sum(F.xxhash64(F.lit(tag), "line").cast("decimal(38,0)")).alias(f"_s_{tag}") for tag in ("a", "b")],
    )
    fp = ["_n", "_s_a", "_s_b"]
    ordered = staged(prints.join(upload_order(uploads), "upload_id"), "upload-prints")
    earliest = ordered.groupBy(*fp).agg(
        first_by(["upload_received_at", "upload_id"], []).alias("first")
    ).select(*fp, F.col("first._o1").alias("duplicate_of"))
    candidates = staged(
        ordered.join(earliest, fp)
        .filter(F.col("upload_id") != F.col("duplicate_of"))
        .select("upload_id", "duplicate_of", "_n"),
        "resent-candidates",
    )
    # Only candidates and the uploads they name are compared, so the lines of
    # every other upload stay out of this shuffle.
    originals = candidates.select(F.col("duplicate_of").alias("upload_id")).distinct()
    theirs = lines.join(originals, "upload_id", "left_semi").withColumnRenamed("upload_id", "duplicate_of")
    matched = (
        lines.join(candidates.select("upload_id", "duplicate_of"), "upload_id")
        .join(theirs, ["duplicate_of", "line"], "left_semi")
        .groupBy("upload_id")
        .agg(F.count("*").alias("_matched"))
    )
    return (
        candidates.join(matched, "upload_id")
        .filter(F.col("_matched") == F.col("_n"))
        .select("upload_id", "duplicate_of")
    )


def detection_limit_cells(samples: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cells reported below a detection limit (``<...``), per upload and mapped column."""
    cells = property_cells(measured_lines(samples)).join(
        mapped_columns(mapping), ["upload_id", "soil_property"], "left_semi"
    )
    below = F.coalesce(trim_spaces("raw_value").startswith("<"), F.lit(False))
    return (
        cells.groupBy("upload_id", "soil_property")
        .agg(
            F.count_if(below).alias("n_cells"),
            F.count_if(non_blank("raw_value")).alias("n_nonblank"),
        )
        .filter(F.col("n_cells") > 0)
    )


def approx_property_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile per property, with an exact count.

    ``percentile_approx`` keeps a bounded sketch per property and merges
    partial sketches, so a property with a third of all values is not sorted
    in one task. Relative rank error is ``1 / accuracy``.
    """
    return values.groupBy("property_phys_chem_id").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    ).select(
        "property_phys_chem_id",
        "n_values",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def approx_distinct_specimens_per_site(samples: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Lines per site (exact) and an estimate of its distinct sample ids.

    Theta sketches merge map-side, so the hot monitoring site costs no more
    than any other. They are exact up to ``2 ** log2_entries`` ids and have a
    relative standard deviation of under 1 % beyond.
    """
    lines = distinct_lines(samples.select(*LINE_KEY, "site_code", "texid"))
    site = trim_ws("site_code")
    tid = trim_ws("texid")
    return (
        lines.filter(non_blank(site))
        .groupBy(site.alias("site_code"))
        .agg(
            F.count("*").alias("n_lines"),
            F.coalesce(
                F.theta_sketch_estimate(F.theta_sketch_agg(F.when(non_blank(tid), tid), log2_entries)), F.lit(0)
            ).alias("approx_specimens"),
        )
    )


def profile_layer_gaps(elements: DataFrame) -> DataFrame:
    """Stored layers whose top does not meet the bottom of the layer above.

    Layers of a profile are ranked by depth (upper depth, then file-order
    position) with skew-safe dense numbering, and each layer is matched to the
    one ranked just before it by an equi-join, so even a profile holding a
    third of all layers is compared by many tasks.
    """
    ranked = dense_index_within(
        elements.select("profile_code", "order_element", "upper_depth", "lower_depth"),
        ["profile_code"],
        ["upper_depth", "order_element"],
        "_depth_rank",
    )
    above = ranked.select(
        "profile_code",
        (F.col("_depth_rank") + 1).alias("_depth_rank"),
        F.col("order_element").alias("order_above"),
        F.col("lower_depth").alias("above_lower_depth"),
    )
    pairs = ranked.join(above, ["profile_code", "_depth_rank"])
    diff = F.col("upper_depth") - F.col("above_lower_depth")
    return pairs.filter(diff != 0).select(
        "profile_code",
        "order_element",
        "upper_depth",
        "order_above",
        "above_lower_depth",
        F.when(diff > 0, F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        F.abs(diff).alias("size_cm"),
    )


def unresolved_units(samples: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mapped columns whose declared unit has no catalog factor, with the cells they affect.

    Such columns are converted with factor 1, so their values may be stored in
    the wrong unit; ``n_cells`` counts the distinct lines with a value there.
    """
    unresolved = resolve_mapping(mapping, catalog).filter(~F.col("factor_found"))
    cells = (
        property_cells(measured_lines(samples))
        .filter(non_blank("raw_value"))
        .groupBy("upload_id", F.col("soil_property").alias("source_column"))
        .agg(F.count("*").alias("n_cells"))
    )
    return unresolved.join(cells, ["upload_id", "source_column"], "left").select(
        "upload_id",
        "source_column",
        "property_phys_chem_id",
        "procedure_phys_chem_id",
        "unit_of_measure_id",
        "reference_unit",
        F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"),
    )


def element_depth_conflicts(elements: DataFrame, stored_elements: DataFrame) -> DataFrame:
    """Valid lines whose depths differ from the stored layer at the same profile and position.

    First-wins loading keeps the earliest line of each (profile, position) and
    silently ignores the rest; this lists the ignored lines that disagree.
    ``elements`` is the output of ``derive_elements``.
    """
    valid = elements.filter(
        depth_reason(F.col("upper_depth"), F.col("lower_depth")).isNull()
    ).select(
        "upload_id",
        "line_no",
        trim_ws("profile_code").alias("profile_code"),
        "order_element",
        "upper_depth",
        "lower_depth",
    )
    stored = stored_elements.select(
        "profile_code",
        "order_element",
        F.col("upper_depth").alias("stored_upper_depth"),
        F.col("lower_depth").alias("stored_lower_depth"),
        F.col("upload_id").alias("stored_upload_id"),
        F.col("line_no").alias("stored_line_no"),
    )
    differs = ~(
        F.col("upper_depth").eqNullSafe(F.col("stored_upper_depth"))
        & F.col("lower_depth").eqNullSafe(F.col("stored_lower_depth"))
    )
    return valid.join(stored, ["profile_code", "order_element"]).filter(differs)


def clean_since(lines: DataFrame, checks: dict[str, DataFrame]) -> DataFrame:
    """Per upload the arrival from which on no line is flagged by any check.

    ``clean_since`` is null when the last arrival holds a flagged line, and
    ``clean_lines`` counts the lines received from then on. ``lines`` must be
    free of repeated deliveries.
    """
    key = ["upload_id", "line_no"]
    flagged = reduce(DataFrame.unionByName, [c.select(*key) for c in checks.values()]).distinct()
    arrivals = lines.select(*key, "received_at")
    last = arrivals.join(flagged, key, "left_semi").groupBy("upload_id").agg(F.max("received_at").alias("last_flagged"))
    clean = F.col("last_flagged").isNull() | (F.col("received_at") > F.col("last_flagged"))
    return (
        arrivals.join(last, "upload_id", "left")
        .groupBy("upload_id")
        .agg(F.min(F.when(clean, F.col("received_at"))).alias("clean_since"), F.count_if(clean).alias("clean_lines"))
    )
