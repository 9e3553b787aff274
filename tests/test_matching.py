"""Matches by time, pattern, tree and name against brute force on small rows, and the stint stream with late records."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rxloom.operators.hierarchy import ancestors, ultimate_parent
from rxloom.operators.matching import event_patterns, fitting_patterns, next_match, similar_names, within_periods
from rxloom.operators.stints import therapy_stints
from rxloom.plans.matches import monthly_patient_sketches, patients_by_month_span
from rxloom.sources.tables import SCHEMAS, read_table
from rxloom.streaming.stints import patient_stints, published_stints, start_stint_stream, stream_stints

START = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_next_match_equals_a_search_through_all_rows(spark):
    """One key holds most rows and spans years, another has none to match, and some keys and days are missing."""
    rng = random.Random(1)
    pick = lambda n: [(rng.choice("hhhhab"), day(rng.randrange(900)), rng.randrange(3)) for _ in range(n)]
    left = [*pick(300), ("only left", day(3), 0), (None, day(3), 0), ("h", None, 0), ("h", day(2000), 0)]
    right = [*pick(60), (None, day(5), 1), ("h", None, 1)]
    got = next_match(spark.createDataFrame(left, "k string, d date, match_no int").repartition(5),
                     spark.createDataFrame(right, "k string, e date, v int"), ["k"], "d", "e", ["v"], stretch_days=20)
    want = Counter((k, d, n, min(((e, v) for j, e, v in right if j == k and k and d and e and e >= d), default=None))
                   for k, d, n in left)
    assert Counter((r["k"], r["d"], r["match_no"], r["match"] and tuple(r["match"])) for r in got.collect()) == want


@pytest.mark.parametrize("stretch_days", [1, 17, 500])
def test_periods_hold_the_days_between_their_ends(spark, stretch_days):
    rng = random.Random(2)
    periods = [("a", n, day(s := rng.randrange(300)), day(s + rng.randrange(-3, 90))) for n in range(40)] + [("a", 99, None, day(5))]
    events = [("a", day(rng.randrange(400)), n) for n in range(80)] + [(None, day(3), 100), ("a", None, 101), ("b", day(3), 102)]
    got = within_periods(spark.createDataFrame(events, "k string, at date, event int"),
                         spark.createDataFrame(periods, "k string, period int, s date, e date"), ["k"], "at", "s", "e", stretch_days)
    want = {(p, n) for k, p, s, e in periods for j, at, n in events if j == k and at and s and s <= at <= e}
    rows = [(r["period"], r["event"]) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_most_similar_names_equal_those_of_comparing_all(spark):
    rng = random.Random(3)
    words = "clinic hospital north south care oak pine river saint center".split()
    sets = lambda n: [(rng.choice("xy"), sorted(rng.sample(words, min(len(words), int(rng.expovariate(0.4)))))) for _ in range(n)]
    left, right = sets(60), sets(60)
    got = similar_names(spark.createDataFrame(left, "state string, words array<string>"),
                        spark.createDataFrame(right, "state string, words array<string>"), "state")
    want = set()
    for state, own in left:
        scored = {tuple(other): len(set(own) & set(other)) / len(set(own) | set(other))
                  for place, other in right if place == state and own and other}
        best = max(scored.values(), default=0)
        want |= {(state, tuple(own), other, best) for other, score in scored.items() if score == best >= 0.5}
    assert {(r["state"], tuple(r["left_words"]), tuple(r["right_words"]), r["similarity"]) for r in got.collect()} == want


def test_patterns_take_the_first_fitting_day_of_each_step(spark):
    rows = [("won", 0, "D"), ("won", 0, "D"), ("won", 2, "A"), ("won", 2, "S"), ("won", 1, "S"),  # same-day steps count, earlier ones don't
            ("early", 5, "D"), ("early", 3, "A"), ("early", 7, "S"),  # the appeal came before the denial
            ("none", 1, "A"), (None, 1, "D")]
    events = spark.createDataFrame([(k, day(n), s) for k, n, s in rows], "ref string, at date, status string").repartition(4)
    steps = {s: F.col("status") == s for s in "DAS"}
    got = event_patterns(events, "ref", "at", {"all": [steps[s] for s in "DAS"], "shipped": [steps["S"]]})
    assert {tuple(r) for r in got.collect()} == {
        ("all", "won", 3, 1, day(0), day(2)), ("all", "early", 1, 0, day(5), day(5)),
        ("shipped", "won", 1, 1, day(1), day(1)), ("shipped", "early", 1, 1, day(7), day(7))}


def test_trees_with_a_long_chain_and_cycles(spark):
    """A chain of 300, a cycle of three with a branch, an organisation that is its own parent, and a missing parent."""
    parent = {n: n + 1 for n in range(300)} | {300: None, 400: 401, 401: 402, 402: 400, 403: 400, 500: 500, 600: 999}
    master = spark.createDataFrame(list(parent.items()), "tps_entity_id long, parent_org_id long")
    tops = {row["tps_entity_id"]: tuple(row)[1:] for row in ultimate_parent(master).collect()}
    got = defaultdict(set)
    for row in ancestors(master).collect():
        assert row["ancestor"] not in got[row["id"]]
        got[row["id"]].add(row["ancestor"])
    for node in parent:
        path = [node]
        while parent[path[-1]] in parent and parent[path[-1]] not in path:
            path.append(parent[path[-1]])
        assert got[node] == set(path)
        assert tops[node] == (path[-1], len(path) - 1, int(parent[path[-1]] in path))


def test_month_spans_merge_stored_sketches(spark, sf001):
    """Within 5% of the exact distinct patients, and without the archive once the sketches are stored."""
    status = read_table(spark, sf001, "status_archive")
    stored = monthly_patient_sketches(status)
    assert set(stored.columns) == {"pharmacy", "month", "records", "patients"}
    rows = [r for r in patients_by_month_span(spark, sf001).collect() if r["pharmacy"] is None]
    known = [(r[0], r[1]) for r in status.where("internal_patient_id is not null").select("status_start_date", "internal_patient_id").collect()]
    for row in random.Random(4).sample(rows, 40):
        inside = [p for d, p in known if row["from_month"] <= d.replace(day=1) <= row["to_month"]]
        assert row["records"] == len(inside)
        assert abs(row["approx_patients"] - len(set(inside))) <= max(1, 0.05 * len(set(inside)))


def record(number: int, patient: int | None, pharmacy: str, on: int, status: str) -> tuple:
    return number, patient, pharmacy, START, day(on), "Status", status, None, None, None, "made up"


def test_late_records_end_split_and_renumber_stints(spark, tmp_path):
    """After every batch, and over a restart in the middle, the published stints equal those of all records so far."""
    batches = [
        [record(1, 1, "BLG", 10, "Shipped"), record(2, 1, "BLG", 50, "Shipped"), record(3, None, "BLG", 1, "Shipped")],
        [record(4, 1, "blg ", 30, "Discontinued"), record(5, 2, "DIP", 5, "Shipped")],  # splits the open stint in two
        [record(6, 1, "BLG", 2, "Shipped"), record(7, 1, "BLG", 4, "Discontinued"), record(8, 1, "BLG", 10, "Shipped")],
        [record(9, 2, "OPT", 5, "Discontinued"), record(10, 1, "CVS", 60, "Transferred"), record(11, 3, "CVS", 4000, "Shipped")],
    ]
    as_of, seen = day(100), []
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["status_archive"]).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/files")
        seen += rows
        start_stint_stream(spark, f"{tmp_path}/files", f"{tmp_path}/work", as_of).awaitTermination()
        expected = therapy_stints(spark.createDataFrame(seen, SCHEMAS["status_archive"]), as_of)
        assert Counter(map(tuple, published_stints(spark, f"{tmp_path}/work").collect())) == Counter(map(tuple, expected.collect())), number


def test_streamed_stints_equal_the_batch_job(spark, odd, tmp_path):
    status = read_table(spark, odd, "status_archive")
    for part in range(3):
        status.where(F.col("status_archive_id") % 3 == part).write.mode("append").parquet(f"{tmp_path}/files")
    streamed = stream_stints(spark, f"{tmp_path}/files", f"{tmp_path}/work", dt.date(2027, 1, 5), files_per_batch=2)
    batch = therapy_stints(status, dt.date(2027, 1, 5))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_patient_without_shipments_has_no_stints():
    assert patient_stints({"BLG": {"2025-01-03": [0, 1, 1]}}, START) == []


def test_patterns_of_a_table_fit_as_each_one_alone(spark):
    """Every pair found equals a plain test of that pair; patterns without fixed text, escapes and rare letters are among them."""
    texts = ["RX MATCH OUTLET", "rx match aff hcp", "GEOGRAPHIC SPLIT", "100% split", "100 split", "a_b", "axb", "", None, "ab", "line\nbreak"]
    patterns = ["%RX%MATCH%OUTLET%", "%match%", "GEO%", "%", "", "_%", "100\\%%", "a\\_b", "a_b", "%b", "__", "%zzz%", "%split", None, "line%break"]

    def fits(text: str, pattern: str) -> bool:
        parts = re.findall(r"\\.|.", pattern, re.S)
        expression = "".join({"%": ".*", "_": "."}.get(p, re.escape(p[-1])) for p in parts)
        return re.fullmatch(expression, text, re.S | re.I) is not None

    found = fitting_patterns(spark.createDataFrame([(t,) for t in texts * 2], "name string"),
                             spark.createDataFrame([(p, 1) for p in patterns * 2], "rule string, name int"), "name", "rule")
    expected = [(t, p) for t in texts if t is not None for p in patterns if p is not None and fits(t, p)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
