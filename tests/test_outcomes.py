"""What a load did with each upload, and trends of the stored values."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from solum.plans import queries as q

TABLES = {
    "plot": (q.load_plots, ["plot_code"]),
    "profile": (q.load_profiles, ["profile_code"]),
    "element": (q.load_elements, ["profile_code", "order_element"]),
    "specimen": (q.load_specimens, ["specimen_code"]),
    "result": (q.load_results, ["specimen_code", "observation_phys_chem_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trends_are_least_squares_slopes(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    rows = {name: load(spark, folder).collect() for name, (load, _) in TABLES.items()}
    top = {(e.profile_code, e.order_element) for e in rows["element"] if e.upper_depth < 30}
    plot_of = {p.profile_code: p.plot_code for p in rows["profile"]}
    plots = {p.plot_code: p for p in rows["plot"]}
    specimens = {s.specimen_code: plot_of[s.profile_code] for s in rows["specimen"] if (s.profile_code, s.order_element) in top}
    observed = spark.read.parquet(f"{folder}/observation_phys_chem.parquet").collect()
    name = {o.observation_phys_chem_id: o.property_phys_chem_id for o in observed}
    values = defaultdict(list)
    for r in rows["result"]:
        if r.specimen_code in specimens:
            values[specimens[r.specimen_code], name[r.observation_phys_chem_id]].append(r.value)
    points = defaultdict(list)
    for (plot, prop), found in values.items():
        if plots[plot].plot_date:
            points[plots[plot].site_code, prop].append((plots[plot].plot_date, np.mean(found)))
    want = {}
    for key, found in points.items():
        dates = [d for d, _ in found]
        if min(dates) < max(dates):
            x = np.array([(d - min(dates)).days / 365.25 for d in dates])
            y = np.array([v for _, v in found])
            slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
            want[key] = (len(found), min(dates), max(dates), pytest.approx(slope, rel=1e-9, abs=1e-9))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in q.site_trends(spark, folder).collect()}
    assert want and got == want
