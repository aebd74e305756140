"""Command line: run a survey job over a data folder.

    python -m solum report  DATA OUT     # thirteen issue tables and the summary
    python -m solum bundle  DATA OUT     # the seven harmonized bundle tables
    python -m solum load    DATA WAREHOUSE   # incremental load; prints rows added
    python -m solum views   WAREHOUSE DATA OUT   # locations (CSV) and attribute view
    python -m solum query   NAME DATA OUT    # any named query, written as Parquet

DATA holds the input tables as ``<name>.parquet``. Set the master, shuffle
partitions and ``spark.checkpoint.dir`` with ``--conf key=value`` (repeatable).
"""

from __future__ import annotations

import argparse
import json
import os

from solum.session import build_session
from solum.sources.tables import SurveyTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m solum")
    parser.add_argument("job", choices=["report", "bundle", "load", "views", "query"])
    parser.add_argument("args", nargs="+")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[])
    opts = parser.parse_args(argv)
    conf = dict(c.split("=", 1) for c in opts.conf)
    spark = build_session(opts.master, extra_conf=conf)

    if opts.job == "report":
        from solum.operators.lines import distinct_lines
        from solum.operators.quality import qc_summary, run_checks
        from solum.sources.sinks import write_qc_report

        data, out = opts.args
        t = SurveyTables.read(spark, data)
        lines = distinct_lines(t.samples.drop("field_notes")).checkpoint(eager=True)
        paths = write_qc_report(run_checks(lines, t.mapping, t.catalog, distinct_input=True), out)
        written = {k: spark.read.parquet(p) for k, p in paths.items()}
        qc_summary(written, lines).write.parquet(
            os.path.join(out, "summary")
        )
    elif opts.job == "bundle":
        from solum.operators.harmonize import harmonize
        from solum.sources.sinks import write_bundle

        data, out = opts.args
        t = SurveyTables.read(spark, data)
        write_bundle(harmonize(t.samples.drop("field_notes"), t.uploads, t.mapping, t.catalog), out)
    elif opts.job == "load":
        from solum.operators.warehouse import Warehouse

        data, root = opts.args
        print(json.dumps(Warehouse(spark, root).load(SurveyTables.read(spark, data))))
    elif opts.job == "views":
        from solum.operators import views as V
        from solum.operators.warehouse import Warehouse
        from solum.sources.sinks import export_csv

        root, data, out = opts.args
        stored = Warehouse(spark, root).stored(SurveyTables.read(spark, data).observations)
        locs = V.locations(stored)
        export_csv(locs, os.path.join(out, "locations_csv"))
        properties = V.specimen_properties(stored.results, stored.observations)
        V.attribute_view(locs, properties).write.parquet(
            os.path.join(out, "survey_attribute_view")
        )
    else:
        from solum.plans import queries

        name, data, out = opts.args
        getattr(queries, name)(spark, data).write.parquet(out)
    spark.stop()


if __name__ == "__main__":
    main()
