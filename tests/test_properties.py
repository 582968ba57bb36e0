"""Property: the set-wise hospitals table equals applying made-up rows one at a time."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from facility_analytics.plans import replay
from helpers import facility_rows

ROW = st.tuples(
    st.integers(1, 3),                                   # load id
    st.sampled_from(["100001", "100002", "100003"]),     # facility id (few, so keys repeat)
    st.sampled_from(["Alpha", "Beta", None, "  Gamma  "]),
    st.sampled_from(["1", "5", "4.9", None, "x"]),
)


def one_at_a_time(rows):
    table = {}
    for load, seq, fid, name, rating in sorted(rows, key=lambda r: (r[0], r[1])):
        clean = name.strip() if name else None
        if clean is None:
            continue
        r = None
        if rating not in (None, "x"):
            r = int(float(rating))
            r = r if 1 <= r <= 5 else None
        table[fid] = (clean, r, load)
    return table


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_setwise_upsert_equals_sequential_application(spark, rows):
    numbered = []
    for i, (load, fid, name, rating) in enumerate(rows):
        # Later loads always arrive later: the arrival number grows with the load.
        numbered.append((load, load * 1000 + i, fid, name, rating))
    df = facility_rows(spark, [
        dict(load_id=load, _seq=seq, facility_id=fid, facility_name=name, hospital_overall_rating=rating)
        for load, seq, fid, name, rating in numbered
    ])
    got = {r["facility_id"]: (r["facility_name"], r["overall_rating"]) for r in replay.current_hospitals(df).collect()}
    want = {fid: (name, rating) for fid, (name, rating, _) in one_at_a_time(numbered).items()}
    assert got == want


def test_hot_facility_measures_match_brute_force(spark):
    from decimal import Decimal

    from helpers import visit_rows

    # Made-up loads: facility 100001 holds a third of the measure rows; 100004 arrives in load 2.
    hospitals = [dict(load_id=load, _seq=load * 100000 + i, facility_id=fid, facility_name="H")
                 for load in (1, 2, 3) for i, fid in enumerate(["100001", "100002", "100003"] + (["100004"] if load > 1 else []))]
    visits, seq = [], 0
    for load in (1, 2, 3):
        for i in range(90):
            fid = "100001" if i % 3 == 0 else ["100002", "100003", "100004"][i % 3 - 1 if i % 3 else 0]
            seq += 1
            visits.append(dict(load_id=load, _seq=load * 100000 + 1000 + seq, facility_id=fid,
                               measure_id=f"M{i % 4}", score=str(i), end_date=["06/30/2023", "2024-06-30", None][i % 3]))
    fac, vis = facility_rows(spark, hospitals), visit_rows(spark, visits)
    first_load = {}
    for h in hospitals:
        first_load.setdefault(h["facility_id"], h["load_id"])
    keys = {}
    for v in sorted(visits, key=lambda r: r["_seq"]):
        if first_load.get(v["facility_id"], 99) > v["load_id"]:
            continue
        end = None if v["end_date"] is None else ("2023-06-30" if "/" in v["end_date"] else "2024-06-30")
        k = (v["facility_id"], v["measure_id"], end)
        first = keys.get(k, (None, v["_seq"]))[1]
        keys[k] = (Decimal(v["score"]).quantize(Decimal("0.01")), first)
    order = sorted(keys, key=lambda k: keys[k][1])
    want = {k: (i + 1, keys[k][0]) for i, k in enumerate(order)}
    got = {(r["facility_id"], r["measure_id"], None if r["period_end"] is None else str(r["period_end"])): (r["metric_id"], r["score"])
           for r in replay.current_measures(vis, fac).collect()}
    assert got == want
