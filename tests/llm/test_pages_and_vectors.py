"""Page texts, web archives and neighbour search on rows made for the tests."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from rxloom.llm.archives import members, read_archives, write_archives
from rxloom.llm.neighbours import build_index, nearest, vectors_of
from rxloom.llm.pages import extract_text, main_text
from rxloom.session import new_run_dir

PROSE = "The river rose in the night and by morning the lower road was gone, so we walked the ridge."


@pytest.mark.parametrize("html, text", [
    ("", ""), ("   ", ""), ("<html><body></body></html>", ""),
    (f"<p>{PROSE}", PROSE),
    (f"<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p><b>{PROSE}<br><p>Two\n  lines</article><footer>x</footer>",
     f"A & B\n\n{PROSE}\n\nTwo lines"),
    (f"<body><div id=menu><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div class='post'><p>{PROSE}</p><p>{PROSE}</p>"
     f"</div><div class='comments'><p>{PROSE} says a reader</p></div><div class='cookie-notice'>We use cookies</div></body>",
     f"{PROSE}\n\n{PROSE}"),
    (f"<article><p>{PROSE}</p><script>var t='</p>';</script><form>Name</form><aside>More</aside><p>End.</p></article>", f"{PROSE}\n\nEnd."),
    (f"<div class='site has-sidebar'><div class=menu>Home</div><article><p>{PROSE}</p></article><div class=sidebar>News</div></div>", PROSE),
    (f"<form action=/><div class='page widget'><p>{PROSE}</p><p>{PROSE}</p></div><div class=share>Share</div><select><option>x</select></form>",
     f"{PROSE}\n\n{PROSE}"),
    (f"<main><article><p>{PROSE}</p></article><div class=related><article>Next: the ridge</article></div></main>", PROSE),
    (f"<article><ul><li>One<li>Two</ul><p>{PROSE} <a href=x>link</a> end</p></article></div></p>", f"One\n\nTwo\n\n{PROSE} link end"),
    (f"<article><h1>A</h1><p>{PROSE}</p><section class=comments><article class='comment odd'><p>{PROSE} I agree</p></article>"
     f"<article><p>Me too</p></article></section></article><article class=comment-7><p>{PROSE} No</p></article>", f"A\n\n{PROSE}"),
    (f"<article class='post has-comments'><h2 id=related-work>Related work</h2><p class='market share'>{PROSE}</p><p class=ad>Buy</p></article>",
     f"Related work\n\n{PROSE}"),
    (f"<body><h1>The Gazette</h1><div><h1>High water</h1><div class=post><p>{PROSE}</p><p>{PROSE}</p></div></div></body>",
     f"High water\n\n{PROSE}\n\n{PROSE}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + PROSE) == PROSE
    assert len(main_text(f"<article>{f'<p>{PROSE}</p>' * 5000}</article>")) == 5000 * (len(PROSE) + 2) - 2


def test_extract_keeps_columns_and_null_pages(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, f"<p>{PROSE}", "old")], "page_id int, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).collect()) == [(1, ""), (1, PROSE)]


def test_archives_round_trip(spark):
    long = "ü" * 80
    rows = [(5, "http://a", long), (3, None, long), (9, "http://b", long), (4, "http://c", "short"), (6, "http://d", "short"),
            (7, "x", None), (8, "x", ""), (9, "http://b", long), (None, "n", long), (10, "bad\r\nurl", "a\r\n\r\nb" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    read = read_archives(write_archives(pages, new_run_dir(spark, "packages"))).collect()
    got = sorted((r["page_id"] or "", r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or "") for r in read)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        again = html == long and page_id != 3
        expected.append((str(page_id or ""), len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                         "3" if again else ""))
    assert got == sorted(expected)
    assert all(hashlib.sha256(r["payload"]).hexdigest() == r["payload_digest"] for r in read if r["payload"] is not None)
    assert read_archives(write_archives(pages.limit(0), new_run_dir(spark, "packages"))).count() == 0


class Source:
    """Bytes with the interface of a random-access file."""

    def __init__(self, data):
        self.file = pa.BufferReader(data)

    def size(self):
        return self.file.size()

    def read_at(self, n, at):
        return self.file.read_at(n, at)


@pytest.mark.parametrize("many", [3, 70_000])
def test_zip_directories(many):
    """Over 65,535 members need the ZIP64 end record."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(many):
            package.writestr(f"m{i}", str(i))
    data = out.getvalue()
    found = members(Source(data))
    assert len(found) == many
    for i in (0, many // 2, many - 1):
        at, size = found[f"m{i}"]
        assert data[at:at + size] == str(i).encode()
    with pytest.raises(ValueError):
        members(Source(b"not a package"))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0, None]), (5004, [2.0, 1.0]), (5005, [1.0, 1.0]), (None, [1.0])]
    table = vectors_of(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = {}
    for r in nearest(table.where("id % 20 = 4 or id in (5004, 7)"), build_index(table, shard_rows=900), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found.pop(5004) == [(5005, 3.0)]
    hits = 0
    for query, got in found.items():
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        best = np.lexsort((np.arange(3000), -exact))[:10]
        hits += len({v for v, _ in got} & set(best.tolist()))
        assert len(got) == 10 and all(abs(s - exact[v]) < 1e-9 for v, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
    assert len(found) == 151 and hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("longest", [1.0, 1e5])
def test_neighbours_among_copies_and_beside_a_long_vector(spark, longest):
    """A third of the vectors are equal; ties among them go to the smaller ids, and the others are still found."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    vectors[1] *= longest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = {}
    for r in nearest(table.where("id % 25 = 0"), build_index(table), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, got in found.items():
        exact = (vectors @ vectors[query]).round(12)
        exact[query] = -np.inf
        best = np.lexsort((np.arange(1500), -exact))[:10].tolist()
        hits += len(set(got) & set(best))
        assert query % 3 or got == best
    assert len(found) == 60 and hits >= 0.95 * 10 * len(found)


def test_few_or_no_vectors(spark):
    few = vectors_of(spark.createDataFrame([(20, [1.0, 2.0]), (21, [1.0, 0.5])], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert [tuple(r) for r in nearest(few.where("id = 20"), build_index(few)).collect()] == [(20, 1, 21, 2.0)]
    assert nearest(few.limit(0), build_index(few.limit(0))).count() == 0
