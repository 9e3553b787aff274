"""Hand-worked cases and brute-force checks of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rxloom.functions import calendar as C
from rxloom.functions.codes import SPLIT_CONFIDENCE_RULES, canonical_pharmacy, classify_by_pattern
from rxloom.functions.keys import ndc11, outlet_crosswalk_key, pad_key
from rxloom.functions.numbers import is_numeric_text, weeks_of_supply
from rxloom.operators import history as H
from rxloom.operators import inventory as I
from rxloom.operators import layout as L
from rxloom.operators import stints as ST
from rxloom.operators import journeys as J
from rxloom.operators.hierarchy import ultimate_parent
from rxloom.sources.tables import SCHEMAS

D = dt.date


def _status_rows(spark, rows):
    """Status records (id, patient, spid, referral, status date, record type, status, substatus, implicit)."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8] if len(r) > 8 else None,
             dt.datetime(2021, 1, 1), "f") for r in rows]
    return spark.createDataFrame(full, SCHEMAS["status_archive"])


def test_business_days_per_year(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit(D(2021, 1, 1)), F.lit(D(2025, 12, 31)))).alias("d"))
    got = {r["y"]: r["n"] for r in days.groupBy(F.year("d").alias("y"))
           .agg(F.sum(C.business_day_flag("d")).alias("n")).collect()}
    assert (got[2021], got[2022], got[2023], got[2025]) == (251, 251, 250, 250)
    names = {r["d"]: r["h"] for r in days.select("d", C.holiday_name("d").alias("h")).collect()}
    assert names[D(2025, 1, 20)] == "Inauguration Day"
    assert names[D(2021, 12, 24)] is None and names[D(2022, 12, 26)] is None
    assert names[D(2022, 6, 20)] == "Emancipation Day" and names[D(2023, 11, 10)] == "Veterans Day"
    assert names[D(2021, 7, 5)] == "Independence Day" and names[D(2021, 7, 4)] is None


def test_expressions(spark):
    df = spark.createDataFrame([("123", "173-0896-01", "77", "NS1", "400123"),
                                ("123456", "00173089601", "77", "X1", "BLG-000012"),
                                ("7", "1", "78", None, "3E7"), ("", "", "", "ns2", "E5"),
                                (None, None, None, None, "-1.5")],
                               "k string, n string, o string, s string, p string")
    rows = df.select(pad_key("k", 5).alias("pk"), ndc11("n").alias("n11"),
                     outlet_crosswalk_key("o", "s").alias("ck"), is_numeric_text("p").alias("num")).collect()
    assert [r["pk"] for r in rows] == ["00123", None, "00007", "00000", None]
    assert [r["n11"] for r in rows][:3] == ["00173089601", "00173089601", "00000000001"]
    assert [r["ck"] for r in rows][:4] == ["77^INS1", "77", "78", "^Ins2"]
    assert [r["num"] for r in rows] == [True, False, True, False, True]


def test_weeks_of_supply_is_exact(spark):
    df = spark.createDataFrame([(2, 3), (1, 0), (None, 3), (10, 4), (-7, 3), (1, 7)], "oh long, s long")
    got = [r[0] for r in df.select(weeks_of_supply("oh", "s")).collect()]
    assert got == [Decimal("2.933330"), None, None, Decimal("11.000000"), Decimal("-10.266665"),
                   Decimal("0.628571")]


def test_split_confidence_rules(spark):
    df = spark.createDataFrame([("RX MATCH OUTLET",), ("rx match aff hcp",), ("GEOGRAPHIC SPLIT",),
                                ("OTHER",), ("RX MATCH AFF PARENT ORGANIZATION",), (None,)], "m string")
    got = [r[0] for r in df.select(classify_by_pattern("m", SPLIT_CONFIDENCE_RULES)).collect()]
    assert got == ["High", "Medium", "Low", None, "High", None]


def test_pharmacy_codes_fold_case_and_spaces(spark):
    df = spark.createDataFrame([("Dip",), ("DIP ",), ("opt",), ("BLG",)], "s string")
    assert [r[0] for r in df.select(canonical_pharmacy("s")).collect()] == ["OPT", "OPT", "OPT", "BLG"]


def test_restatement_cases(spark):
    rows = [(1, 10, "a"), (2, 10, "A"), (3, 20, "b"), (4, 20, "c"), (5, 30, "d"), (6, 30, "e"), (7, 30, "d"),
            (8, 40, "a")]
    hist = spark.createDataFrame(rows, "history_id long, src_id long, p string")
    over = spark.createDataFrame([(10, 1), (20, 3), (30, 5)], "src_id long, ref_history_id long")
    got = sorted(tuple(r) for r in H.current_keys(hist, over, payload=["p"]).collect())
    assert got == [(1, 10, "N"), (3, 20, "N"), (4, 20, "Y"), (5, 30, "N"), (5, 30, "Y")]
    by_key = sorted(tuple(r) for r in H.current_keys(hist, over, scope="key", payload=["p"]).collect())
    assert (8, 40, "N") in by_key


def test_stints_hand_cases(spark):
    a = D(2021, 6, 30)
    rows = [(1, 1, "BLG", D(2021, 1, 1), D(2021, 1, 5), "Dispense", "Shipped", None),
            (2, 1, "BLG", D(2021, 1, 1), D(2021, 2, 5), "Dispense", "Shipped", None),
            (3, 1, "BLG", D(2021, 1, 1), D(2021, 4, 1), "Dispense", "Shipped", None),
            (4, 1, "BLG", D(2021, 1, 1), D(2021, 2, 5), "Status", "Discontinued", None),
            (5, 2, "DIP", D(2021, 1, 1), D(2021, 1, 10), "Dispense", "Shipped", None),
            (6, 2, "OPT", D(2021, 1, 1), D(2021, 2, 10), "Dispense", "Shipped", None),
            (7, 2, "OPT", D(2021, 1, 1), D(2021, 7, 15), "Status", "Discontinued", None),
            (8, 3, "BLG", D(2021, 1, 1), D(2021, 1, 1), "Dispense", "Shipped", None),
            (9, 3, "BLG", D(2021, 1, 1), D(2021, 1, 31), "Status", "Discontinued", None),
            (10, 3, "CVS", D(2021, 1, 1), D(2021, 3, 1), "Dispense", "Shipped", None),
            (11, 4, "BLG", D(2021, 1, 1), D(2021, 7, 2), "Dispense", "Shipped", None),
            (12, None, "BLG", D(2021, 1, 1), D(2021, 1, 2), "Dispense", "Shipped", None)]
    st = ST.therapy_stints(_status_rows(spark, rows), a)
    got = sorted((r.patient_id, r.pharmacy, r.stint, r.start_date, r.end_date, r.therapy_days, r.is_latest,
                  r.shipments) for r in st.collect())
    assert got == [(1, "BLG", 1, D(2021, 1, 5), D(2021, 2, 5), 32, 0, 3),
                   (1, "BLG", 2, D(2021, 4, 1), a, 91, 1, 3),
                   (2, "OPT", 1, D(2021, 1, 10), D(2021, 7, 15), 187, 1, 2),
                   (3, "BLG", 1, D(2021, 1, 1), D(2021, 1, 31), 31, 0, 1),
                   (3, "CVS", 1, D(2021, 3, 1), a, 122, 1, 1)]


def _greedy(ships, stops, as_of):
    out, covered_until = [], None
    for s in sorted(ships):
        if covered_until is not None and s <= covered_until:
            continue
        later = [x for x in stops if x >= s]
        end = min(later) if later else None
        out.append((s, end if end else as_of, 0 if end else 1))
        if end is None:
            break
        covered_until = end
    return out


def test_stints_equal_greedy_model(spark):
    rng = random.Random(7)
    as_of = D(2022, 1, 1)
    rows, truth, rid = [], {}, 0
    for p in range(150):
        ships = {D(2021, 1, 1) + dt.timedelta(days=rng.randrange(0, 400)) for _ in range(rng.randrange(1, 12))}
        stops = {D(2021, 1, 1) + dt.timedelta(days=rng.randrange(-20, 420)) for _ in range(rng.randrange(0, 4))}
        for d in ships:
            rid += 1
            rows.append((rid, p, "BLG", D(2021, 1, 1), d, "Dispense", "Shipped", None))
            if rng.random() < 0.2:
                rid += 1
                rows.append((rid, p, "BLG", D(2021, 1, 1), d, "Dispense", "Shipped", None))
        for d in stops:
            rid += 1
            rows.append((rid, p, "BLG", D(2021, 1, 1), d, "Status", "Discontinued", None))
        truth[p] = _greedy([d for d in ships if d <= as_of], stops, as_of)
    events = ST.therapy_events(_status_rows(spark, rows), as_of)
    got = {}
    for r in ST.stint_boundaries(events, as_of).orderBy("patient_id", "stint").collect():
        got.setdefault(r.patient_id, []).append((r.start_date, r.end_date, r.is_open))
    assert {p: v for p, v in truth.items() if v} == got


def test_incomplete_spell_cases(spark):
    a = D(2021, 6, 30)
    rows = [(1, 5, "BLG", D(2021, 1, 1), D(2021, 1, 4), "Status", "Pending", "Patient Contact"),
            (2, 5, "BLG", D(2021, 1, 1), D(2021, 1, 6), "Status", "Pending", None),
            (3, 5, "BLG", D(2021, 1, 1), D(2021, 1, 10), "Status", "Approved", "Complete"),
            (4, 6, "BLG", D(2021, 1, 1), D(2021, 6, 1), "Status", "Pending", "Missing Information"),
            (5, 7, "BLG", D(2021, 1, 1), D(2021, 1, 4), "Status", "Pending", "Physician Contact"),
            (6, 8, "BLG", D(2021, 2, 1), D(2021, 2, 1), "Status", "Pending", "Appeal"),
            (7, 8, "BLG", D(2021, 2, 1), D(2021, 2, 3), "Status", "Denied", None),
            (8, 8, "BLG", D(2021, 2, 1), D(2021, 2, 3), "Status", "Pending", "Appeal"),
            (9, 9, "DIP", D(2021, 1, 4), D(2021, 1, 5), "Status", "Transferred", None, "OPT"),
            (10, 10, "TWT", D(2021, 1, 4), D(2021, 1, 5), "Status", "Transferred", None)]
    ra = {r.referral_key: r for r in J.referral_attributes(_status_rows(spark, rows), a).collect()}
    k = "5_20210101_BLG"
    assert (ra[k].incomplete_start_date, ra[k].incomplete_end_date, ra[k].incomplete_days) == (
        D(2021, 1, 4), D(2021, 1, 10), 7)
    assert (ra["6_20210101_BLG"].incomplete_end_date, ra["6_20210101_BLG"].incomplete_days) == (None, 30)
    assert ra["7_20210101_BLG"].incomplete_days is None and ra["7_20210101_BLG"].is_incomplete_referral == 1
    r8 = ra["8_20210201_BLG"]
    assert (r8.first_appeal_date, r8.first_pending_date, r8.is_incomplete_referral) == (
        D(2021, 2, 3), D(2021, 2, 1), 0)
    assert ra["9_20210104_OPT"].is_transferred == 0 and ra["10_20210104_TWT"].is_transferred == 0


def test_inventory_report_case(spark):
    rows = [("A", "2021-01-08", "10", "20", "5"), ("A", "2021-01-15", "10", "40", "5"),
            ("B", "2021-01-08", "0", "30", "0"), ("123", "2021-01-08", "5", "10", "1"),
            ("C", "2018-01-05", "1", "1", "1")]
    inv = spark.createDataFrame([(p, "n", d, d, s, o, r, "f") for p, d, s, o, r in rows], SCHEMAS["sp_inventory"])
    lines = I.inventory_lines(inv)
    months = [r.month_start for r in I.reporting_months(lines, D(2021, 6, 30)).collect()]
    assert months == [D(2021, 1, 1)]
    rep = I.report_long(lines, months).collect()
    assert len(rep) == 20
    cell = {(r.concept, r.pharmacy): r.value for r in rep}
    assert cell[("Bottles Received", "A")] == Decimal("10") and cell[("Bottles Received", "Total")] == Decimal("11")
    assert cell[("Week On Hand", "A")] == Decimal("26.4") and cell[("Week On Hand", "B")] is None
    assert cell[("Week On Hand", "Total")] == Decimal("35.2")
    assert cell[("Total Week On Hand", "Total")] == Decimal("19.8")
    assert cell[("Bottles On Hand", "Total")] == Decimal("100") and cell[("Bottles Sold", "C")] is None


def test_donut_counts(spark):
    vals = spark.createDataFrame([("g", 0, 32), ("g", 2, 6), ("g", 3, 25)], "grp string, code int, value long")
    b = L.slice_bounds(L.slice_shares(vals, ["grp"]), ["grp"])
    ends = sorted(round(r.end_deg, 6) for r in b.collect())
    assert ends == [182.857143, 217.142857, 360.0]
    pts = L.donut_points(b, ["grp"])
    per_ring = [r["n"] for r in pts.groupBy("radius").agg(F.countDistinct("degrees").alias("n"))
                .orderBy("radius").collect()]
    assert per_ring == [44, 56, 67, 77, 89, 100]
    colours = {r.colour: r["count"] for r in pts.groupBy("colour").count().collect()}
    assert colours == {"Gray": 221, "Yellow": 41, "Green": 171}
    exact = L.donut_points(b, ["grp"], exact=True)
    assert exact.count() == 429
    assert {r.colour: r["count"] for r in exact.groupBy("colour").count().collect()} == {
        "Gray": 221, "Yellow": 41, "Green": 167}


def test_ultimate_parent_with_cycle(spark):
    master = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99), (7, 7)],
                                   "tps_entity_id long, parent_org_id long")
    got = sorted(tuple(r) for r in ultimate_parent(master).collect())
    assert got == [(1, 1, 0, 0), (2, 1, 1, 0), (3, 1, 2, 0), (4, 5, 1, 1), (5, 4, 1, 1), (6, 6, 0, 0), (7, 7, 0, 1)]


def test_forecast_equals_least_squares(spark):
    import numpy as np
    rng = random.Random(3)
    rows = []
    for p in ["P1", "P2", None]:
        for m in range(1, 16):
            for w in (1, 8, 15):
                rows.append((p, "n", f"2024-{m:02d}-{w:02d}" if m <= 12 else f"2025-{m - 12:02d}-{w:02d}",
                             "x", str(rng.randrange(0, 40)), "5", "1", "f"))
    lines = I.inventory_lines(spark.createDataFrame(rows, SCHEMAS["sp_inventory"]))
    got = {r.pharmacy: r for r in I.sold_forecast(lines, 6).collect()}
    for p in ["P1", "P2", None]:
        monthly = {}
        for r in rows:
            if r[0] == p:
                monthly[r[2][:7]] = monthly.get(r[2][:7], 0) + int(r[4])
        ys = np.array([monthly[k] for k in sorted(monthly)], dtype=float)
        ts = np.arange(1 - len(ys), 1, dtype=float)
        weights = 2 ** (ts / 6)
        slope, icpt = np.polyfit(ts, ys, 1, w=np.sqrt(weights))
        errors = (weights * (ys - icpt - slope * ts) ** 2).sum()
        months = weights.sum() ** 2 / (weights ** 2).sum()
        se = np.sqrt(errors / (months - 2) / (weights * (ts - np.average(ts, weights=weights)) ** 2).sum())
        expected = icpt + slope if abs(slope) > 2 * se else np.average(ys, weights=weights)
        assert abs(got[p].forecast_sold - max(expected, 0.0)) < 0.01
        assert got[p].trend_used == bool(abs(slope) > 2 * se)
        assert got[p].months_used == 15 and got[p].last_month_sold == ys[-1]


def test_life_table_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, "BLG", 1, D(2021, 1, 1), D(2021, 1, 1), 1 if rng.random() < 0.3 else 0, rng.randrange(1, 400))
            for i in range(300)]
    st = spark.createDataFrame(rows, "patient_id long, pharmacy string, stint int, start_date date, "
                                     "end_date date, is_open int, therapy_days int")
    table = {r.tenure: (r.at_risk, r.ended) for r in ST.discontinuation_life_table(st).collect()}
    for b in (0, 30, 120, 300):
        obs = [r for r in rows if r[6] > b and (r[5] == 0 or r[6] > b + 90)]
        ended = [r for r in obs if r[5] == 0 and r[6] <= b + 90]
        assert table.get(b, (0, 0)) == (len(obs), len(ended))


def test_approximations_within_bounds(spark, sf001):
    from rxloom.plans import patients as P
    approx = {(r.pharmacy, r.month_start): r for r in P.approx_patients_by_pharmacy_month(spark, sf001).collect()}
    s = J.prepare_status(spark.read.parquet(f"{sf001}/status_archive.parquet")).filter(
        F.col("patient_id").isNotNull())
    exact = s.groupBy("pharmacy", F.trunc("status_date", "month").alias("m")).agg(
        F.countDistinct("patient_id").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.pharmacy, r.m)].approx_patients - r.n) <= 0.05 * r.n
    q = {r.pharmacy: r for r in P.therapy_days_quantiles(spark, sf001).collect()}
    days = {}
    for r in ST.stint_table(spark.read.parquet(f"{sf001}/status_archive.parquet"), P.AS_OF).collect():
        days.setdefault(r.pharmacy, []).append(r.therapy_days)
    import math
    for ph, v in days.items():
        v.sort()
        n = len(v)
        for qq, got in ((0.5, q[ph].p50_days), (0.9, q[ph].p90_days)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(qq * n)) for k in ranks) <= max(0.01 * n, 1)


def test_global_row_number_is_total_order(spark):
    from rxloom.operators.numbering import global_row_number
    rng = random.Random(11)
    uniform = [(rng.choice([None, "a", "b", "c"]), rng.randrange(0, 50), i) for i in range(500)]
    hot = [("a" if rng.random() < 0.9 else "b", rng.randrange(0, 50), i) for i in range(800)]
    for rows in (uniform, hot):
        df = spark.createDataFrame(rows, "k string, v int, i int")
        got = {r.i: r.row_id for r in global_row_number(df, ["k"], ["v", "i"], partitions=7).collect()}
        expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2]))
        assert [got[r[2]] for r in expected] == list(range(1, len(rows) + 1))


def test_resolve_feeds_by_full_and_last_name(spark):
    from rxloom.operators.sales import resolve_feeds
    # made-up registry rows for the test
    reg = spark.createDataFrame([(43, "dbo.tblCompetitorDDD"), (44, "db.dbo.[tblIndication]"),
                                 (45, "dbo.tblOther"), (46, "other.TBLINDICATION")],
                                "feed_id int, table_name string")
    full = sorted(tuple(r) for r in resolve_feeds(reg, {"comp": "dbo.tblCompetitorDDD"}).collect())
    last = sorted(tuple(r) for r in resolve_feeds(reg, {"ind": "tblIndication", "none": "x"},
                                                  by_last_part=True).collect())
    assert full == [("comp", 43)] and last == [("ind", 44), ("ind", 46)]


def test_parent_rollup_one_parent(spark):
    from rxloom.operators.sales import parent_rollup
    outlets = spark.createDataFrame([(1, "a", 5011, 100, None), (2, "b", 5011, 200, None), (3, "c", 5011, 300, None)],
                                    SCHEMAS["outlet_ids"])
    hier = spark.createDataFrame([(1, 10, "p", 100, "c", "Outlet", 0, None), (2, 11, "p", 100, "c", "Outlet", 1, None),
                                  (3, 10, "p", 100, "c", "outlet", 0, None), (4, 12, "p", 200, "c", "Outlet", None, None)],
                                 SCHEMAS["hco_hierarchy"])
    master = spark.createDataFrame([(10, "x", "IDN", 2, None, None, "NY"), (11, "y", "Clinic", 2, None, None, "NY")],
                                   SCHEMAS["hco_master"])
    both = sorted((r.outlet_entity_id, r.parent_hco_id or 0, r.rollup_entity_id)
                  for r in parent_rollup(outlets, hier, master).collect())
    assert both == [(100, 10, 10), (100, 11, 11), (200, 12, 200), (300, 0, 300)]
    one = sorted((r.outlet_entity_id, r.parent_hco_id or 0) for r in parent_rollup(outlets, hier, master, True).collect())
    assert one == [(100, 11), (200, 12), (300, 0)]


def test_mask_by_feed_name_pattern(spark):
    from rxloom.operators.sales import mask_and_relabel
    fact = spark.createDataFrame([(1, "s1", 209), (2, "s2", 7), (3, "s3", 3003), (4, "s4", 8)],
                                 "row_id long, source_transaction_id string, datafeed_id int")
    # made-up feed names for the test
    names = spark.createDataFrame([(7, "LOAD_HUB_FILLS_2024"), (8, "Claims")], "datafeed_id int, feed_name string")
    out = mask_and_relabel(fact, [3003], {209: "Second pharmacy fills"}, names, "%HUB_FILLS_%")
    got = sorted((r.row_id, r.source_transaction_id, r.feed_label) for r in out.collect())
    assert got == [(1, "s1", "Second pharmacy fills"), (2, None, "LOAD_HUB_FILLS_2024"), (3, None, "3003"),
                   (4, "s4", "Claims")]


def test_sales_dimension_joins_do_not_fan_out(spark, odd):
    from rxloom.operators import sales as S
    from rxloom.sources.tables import Tables
    t = Tables(spark, odd)
    staged = S.conform(S.tag_market(t.staged_transactions))
    assert S.enrich(staged, t.products).count() == staged.count()
    legacy = S.legacy_feed(t.ddd_outlet_sales, t.products, t.outlet_ids, t.hco_hierarchy, t.hco_master)
    assert S.exclusion_score(legacy).count() == legacy.count()
    fact = S.conform_feeds(t.staged_transactions,
                           S.indication_feed(t.ddd_indication_sales, t.products, t.outlet_ids, t.hco_hierarchy,
                                             t.hco_master), S.exclusion_score(legacy))
    orgs = S.resolve_organization(fact, t.hco_hierarchy, t.hco_master)
    aff = S.primary_affiliations(t.hco_hierarchy).groupBy("prescriber_id").count()
    extra = (fact.filter(F.col("entity_type_id") == 1).join(aff, fact["entity_id"] == aff["prescriber_id"])
             .agg(F.sum(F.col("count") - 1)).first()[0] or 0)
    assert orgs.count() == fact.count() + extra


def _python_holidays(year):
    """The twelve rules computed with datetime arithmetic; later rules win the name."""
    def nth(month, weekday, n):
        d = dt.date(year, month, 1)
        d += dt.timedelta(days=(weekday - d.weekday()) % 7)
        return d + dt.timedelta(weeks=n - 1)

    def last(month, weekday):
        d = nth(month, weekday, 1)
        while (d + dt.timedelta(weeks=1)).month == month:
            d += dt.timedelta(weeks=1)
        return d

    def observed(month, day, sat_to_fri=False):
        d = dt.date(year, month, day)
        if d.weekday() == 6:
            return d + dt.timedelta(days=1)
        if d.weekday() == 5 and sat_to_fri:
            return d - dt.timedelta(days=1)
        return d

    rules = [("New Year's Day", dt.date(year, 1, 1)), ("Martin Luther King's Day", nth(1, 0, 3)),
             ("Inauguration Day", observed(1, 20) if year % 4 == 1 else None),
             ("Presidents' Day", nth(2, 0, 3)), ("Memorial Day", last(5, 0)),
             ("Emancipation Day", observed(6, 19) if year >= 2021 else None),
             ("Independence Day", observed(7, 4)), ("Labor Day", nth(9, 0, 1)), ("Columbus Day", nth(10, 0, 2)),
             ("Veterans Day", observed(11, 11, sat_to_fri=True)), ("Thanksgiving Day", nth(11, 3, 4)),
             ("Christmas Day", dt.date(year, 12, 25))]
    out = {}
    for name, day in rules:
        if day is not None:
            out[day] = name
    return out


def test_holiday_rules_equal_datetime_model(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit(D(2015, 1, 1)), F.lit(D(2030, 12, 31)))).alias("d"))
    got = {r.d: r.h for r in days.select("d", C.holiday_name("d").alias("h")).collect() if r.h is not None}
    expected = {}
    for year in range(2015, 2031):
        expected.update(_python_holidays(year))
    assert got == expected


def test_donut_ring_parameters(spark):
    vals = spark.createDataFrame([("g", 1, 1)], "grp string, code int, value long")
    b = L.slice_bounds(L.slice_shares(vals, ["grp"]), ["grp"])
    exact = L.donut_points(b, ["grp"], exact=True, rings=(2, 3), density=4)
    assert sorted((r.radius, r["count"]) for r in exact.groupBy("radius").count().collect()) == [(2.0, 4), (3.0, 8)]


def test_resending_latest_content_changes_nothing(spark, tiny):
    from rxloom.sources.tables import read_table
    hist = read_table(spark, tiny, "sales_history")
    over = read_table(spark, tiny, "history_overrides")
    top = hist.agg(F.max("history_id")).first()[0]
    latest = hist.groupBy("src_id").agg(F.max("history_id").alias("history_id"))
    resent = (hist.join(latest, ["src_id", "history_id"], "left_semi")
              .filter(F.pmod(F.col("src_id"), F.lit(3)) == 0)
              .withColumn("history_id", F.col("history_id") + top))
    before = sorted(tuple(r) for r in H.current_keys(hist, over).collect())
    after = sorted(tuple(r) for r in H.current_keys(hist.unionByName(resent), over).collect())
    assert resent.count() > 0 and before == after


def test_stints_partition_the_shipments(spark, odd):
    from rxloom.sources.tables import read_table
    as_of = D(2027, 1, 5)
    status = read_table(spark, odd, "status_archive")
    stints = {}
    for r in ST.stint_table(status, as_of).collect():
        stints.setdefault((r.patient_id, r.pharmacy), []).append((r.stint, r.start_date, r.end_date))
    for spans in stints.values():
        spans.sort()
        assert [s[0] for s in spans] == list(range(1, len(spans) + 1))
        for (_, s1, e1), (_, s2, _) in zip(spans, spans[1:]):
            assert s1 <= e1 < s2
    ships = ST.therapy_events(status, as_of).filter(F.col("is_shipment") == 1).collect()
    for r in ships:
        inside = [s for s in stints[(r.patient_id, r.pharmacy)] if s[1] <= r.event_date <= s[2]]
        assert len(inside) == 1


def test_discontinuation_risk_is_calibrated_on_held_out_period(spark, sf001):
    from rxloom.sources.tables import read_table
    status = read_table(spark, sf001, "status_archive")
    cut = D(2026, 3, 31)
    later = cut + dt.timedelta(days=90)
    known = status.filter(F.col("loaded_at") <= F.lit(dt.datetime.combine(cut, dt.time.max)))
    risk = ST.discontinuation_risk(ST.stint_table(known, cut), cut).filter(F.col("risk_90d").isNotNull())
    outcome = ST.stint_table(status, later).select("patient_id", "pharmacy", "start_date", "end_date", "is_open")
    ended = (F.col("is_open") == 0) & (F.col("end_date") <= F.lit(later))
    r = (risk.join(outcome, ["patient_id", "pharmacy", "start_date"], "left")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("risk_90d").alias("pred"),
              F.avg(F.coalesce(ended, F.lit(False)).cast("double")).alias("obs")).first())
    assert r.n >= 100 and abs(r.pred - r.obs) < 0.08


def test_forecast_beats_last_month_on_held_out_months(spark, sf001):
    from rxloom.sources.tables import read_table
    lines = I.inventory_lines(read_table(spark, sf001, "sp_inventory"))
    monthly = I.monthly_sold(lines)
    for cut in (D(2026, 6, 1), D(2026, 9, 1)):
        fc = I.sold_forecast(lines.filter(F.col("inv_date") < F.lit(cut))).filter(F.col("forecast_month") == F.lit(cut))
        actual = monthly.filter(F.col("month_start") == F.lit(cut)).select(F.col("pharmacy").alias("_p"), "sold")
        r = (fc.join(actual, fc["pharmacy"].eqNullSafe(actual["_p"]))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast_sold") - F.col("sold"))).alias("model"),
                  F.avg(F.abs(F.col("last_month_sold") - F.col("sold"))).alias("naive")).first())
        assert r.n >= 10 and r.model < r.naive


def test_dimensions_never_multiply_sales(spark):
    from rxloom.operators import sales as S
    fact = spark.createDataFrame([(1, 3, 1, 2, 4301, 7, 1), (2, None, 9, None, 1, 7, 2), (3, 3, 1, 5, 4301, 8, 1)],
                                 "row_id int, channel_id int, measure_id int, program_id int, datafeed_id int, "
                                 "entity_id long, entity_type_id int")
    lookups = spark.createDataFrame([("channel:3", None, "DDD"), ("channel:3", None, "Other"), ("measure:1", None, "Units"),
                                     ("program:2", "P2", "Bridge"), ("import_feed:4301", "x.y", "Outlets")],
                                    "lookup_key string, code string, name string")
    people = spark.createDataFrame([(7, "C7", " y"), (7, "C7", None)], "prescriber_id long, customer_id string, is_restricted string")
    named = S.name_dimensions(fact, lookups, people).orderBy("row_id")
    assert [(r["channel_id"], r["measure_id"]) for r in named.collect()] == [(3, 1), (None, None), (3, 1)]
    rows = named.drop(*fact.columns).collect()
    assert [tuple(r) for r in rows] == [
        ("DDD", "Units", "Bridge", "P2", "Outlets", 7, "C7", "Y"),
        (None,) * 8,
        ("DDD", "Units", None, None, "Outlets", 8, None, None)]


def test_written_inventory_cross_tab(spark, tiny):
    from rxloom.operators.inventory import CONCEPTS
    from rxloom.plans.inventory import inventory_report
    from rxloom.session import new_run_dir
    from rxloom.sources.sinks import read_current

    folder = new_run_dir(spark, "inventory")
    cells = inventory_report(spark, tiny, table_dir=f"{folder}/report").collect()
    labels = [label for _, label in sorted({(c["month_start"], c["month_label"]) for c in cells})]
    table = read_current(spark, f"{folder}/report")
    rows = table.collect()
    assert table.columns == ["concept", "pharmacy", *labels]
    assert ({(r["concept"], r["pharmacy"], label, r[label]) for r in rows for label in labels}
            == {(c["concept"], c["pharmacy"], c["month_label"], c["value"]) for c in cells})
    assert list(dict.fromkeys(r["concept"] for r in rows)) == list(CONCEPTS)
    for concept in CONCEPTS:
        assert [r["pharmacy"] for r in rows if r["concept"] == concept][-1] == "Total"
