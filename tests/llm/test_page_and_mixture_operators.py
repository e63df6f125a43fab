"""Operators on pages and on sources, on rows made up here."""

import hashlib
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import html, mixing, ordering, queries, sharding, urls, warc
from tests.llm import brute


def test_archives_give_back_every_payload(spark, scratch):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>\r\n" + "é" * 600
    pages = [(1, "http://a/1", "<p>" + "x" * 2000), (2, "http://a/2", "<p>" + "x" * 2000), (3, None, "short"), (4, "http://a/4", "short"),
             (5, "http://a/5\r\nX: y", tricky), (6, "http://a/6", tricky), (7, "http://a/7", None), (8, "", ""), (9, "http://a/9", "\r\n\r\n\r\n")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/out")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/out")).collect()
    got = {int(r.metadata.content.split()[1]): r for r in captures}
    assert len(captures) == len(got) == len(pages)
    for page, _, payload in pages:
        data = (payload or "").encode()
        assert (got[page].http_length, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[page].request.content.startswith(b"GET ")
        if page in (1, 5):
            assert (got[page].type, got[page].refers_to, got[page].content) == ("revisit", f"urn:capture:{page + 1}", b"")
        else:
            assert (got[page].type, got[page].content) == ("response", data)


def test_archives_of_repeated_rows_and_of_none(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "p" * 1500), (1, "u", "p" * 1500), (None, "u", "p" * 1500)], "page_id long, url string, html string")
    for name, rows, kinds in (("some", pages, ["response", "response", "revisit"]), ("none", pages.limit(0), [])):
        warc.write_captures(rows, f"{scratch}/{name}")
        assert sorted(r.type for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/{name}")).collect()) == kinds


def made_up_sources(spark, count=3000):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 6 + ["b", "c", "é", "", None]), rng.randrange(0, 200)) for i in range(count)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, n int").withColumn("shard", F.lit("old"))


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even_and_hold_the_mixture(spark, shards):
    rows, documents = made_up_sources(spark)
    got = sharding.interleave_into_shards(documents, shards).collect()
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += 1
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(shards))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r[1] for r in rows).items():
        # A cut falls anywhere between the rows of the six sources.
        assert all(abs(sources[s][source] - n / shards) <= 2 + 6 * n / len(rows) for s in slots)
    assert sharding.interleave_into_shards(documents.limit(0), shards).count() == 0


def test_running_totals_follow_the_order(spark):
    rows, documents = made_up_sources(spark, 500)
    got = ordering.running_totals(documents, ordering.null_safe_key(F.col("source")), F.col("doc_id") / 500, [], F.col("n")).collect()
    before = defaultdict(lambda: [0, 0])
    for r in sorted(got, key=lambda r: r.row.doc_id):
        assert [r["rank"], r.before] == before[r.row.source]
        before[r.row.source] = [r["rank"] + 1, r.before + r.row.n]


def test_mixture_meets_its_targets(spark):
    rows, documents = made_up_sources(spark)
    planned = mixing.plan_mixture(documents, F.col("n"), shards=8).collect()
    sizes, taken = Counter(), Counter()
    for r in planned:
        sizes[r.source] += r.n
        taken[r.source] += r.n * len(r.draws)
        assert len(r.draws) <= 3 and all(0 <= s < 8 for s in r.draws)
    targets = {r.source: r.target for r in planned}
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1 and len(planned) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 200 + sizes[s] / 1000 for s in sizes)
    mixed = mixing.mix_sources(documents, F.col("n"), shards=8)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.draws) for r in planned if r.draws})
    assert mixing.plan_mixture(documents.limit(0), F.col("n")).count() == 0


def test_quotas_and_caps():
    dealt = mixing.split_quotas(np.array([500, 30, 0, 7]), 13, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [500, 30, 0, 7] and np.ptp(dealt.sum(axis=1)) <= 2


@pytest.mark.parametrize("sizes", [{"a": 90, "b": 5, "c": 5}, {"a": 0}, {"a": 7}, {}, {"a": 1000, "b": 1, "c": 40, "d": 0, "e": 200, "f": 90}])
def test_capped_targets(spark, sizes):
    rows = [(s, n, float(i % 3 + 1)) for i, (s, n) in enumerate(sizes.items())]
    got = mixing.with_targets(spark.createDataFrame(rows, "grp string, total long, weight double")).collect()
    assert {r.grp: r.target for r in got} == pytest.approx(brute.capped_targets(sizes, {s: w for s, _, w in rows}))


def test_mixture_of_very_many_sources(spark):
    """Made-up texts of 12,000 sources; one source holds a third of them, the others one or two texts each."""
    rows = [(i, "hot" if i % 3 == 0 else f"site-{i % 12_001:05d}", 10 + i % 7) for i in range(30_000)] + [(-1, None, 5), (-2, "none", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, n long")
    planned = mixing.plan_mixture(documents, F.col("n"), shards=8).collect()
    sizes, taken, shards = Counter(), Counter(), Counter()
    for r in planned:
        sizes[r.source] += r.n
        taken[r.source] += r.n * len(r.draws)
        shards.update({s: r.n for s in r.draws})
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = brute.capped_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    assert len(sizes) > 10_000 and {r.source: r.target for r in planned} == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 16 + sizes[s] / 1000 for s in sizes)
    assert set(shards) == set(range(8)) and max(shards.values()) < 1.2 * min(shards.values())


def test_url_rules_and_learned_templates(spark):
    made = [(i, f"http://x.example.com/ads/{i}") for i in range(60)] + [(100 + i, f"http://x.example.com/news/{i}") for i in range(60)]
    odd = [(300, None), (301, "no url"), (302, "HTTPS://Www.Example.ORG?q=://b/c"), (303, "http://a.b://c/d#e"), (304, "http://x.example.com"),
           (305, "http://notexample.com/ads/1"), (305, "http://notexample.com/ads/1"), (306, "http://x.example.com/" + "a/" * 5000)]
    pages = spark.createDataFrame(made + odd, "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: r for r in urls.filter_urls(pages, ["com/news/1"], ["example.com/ads/1", "example.com/ads/2", "com/ads/3"]).collect()}
    assert got[15].rule == "example.com/ads/1" and got[30].rule == "com/ads/3" and got[110].rule == "com/news/1"
    assert {got[i].verdict for i in range(60)} == {"block"} and got[45].rule is None
    assert {got[100 + i].verdict for i in range(60)} == {"allow"}
    parts = {i: (got[i].host, got[i].path, got[i].rule) for i in range(300, 306)}
    assert parts == {300: ("", "", None), 301: ("", "", None), 302: ("www.example.org", "", None), 303: ("a.b:", "//c/d", None),
                     304: ("x.example.com", "", None), 305: ("notexample.com", "/ads/1", None)}
    assert urls.filter_urls(pages.limit(0), [], []).count() == 0


def test_templates_without_rules_are_judged_by_their_pages(spark, scratch):
    pages = [(i, f"http://a.example.net/{'tags' if i % 2 else 'news'}/{i}", "<nav>" + "menu " * 60 + "</nav><p>" + "word " * (5 if i % 2 else 80))
             for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in queries.judge_urls(spark, scratch).collect()}
    assert got == {i: (None, "block" if i % 2 else "allow") for i in range(80)}


ARTICLE = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div>
<article class="post with-sidebar"><h1>A &amp; B</h1><p><b>One <i>two</i>&nbsp;three<br>four<p>x &lt; y<script>var t="</p>";</script>
<div class="comments">Nice!</div><form>Mail<input></form><p>Last</article><footer>&copy; me</footer>"""


def test_main_text_of_pages(spark):
    frame_line = "<div>Welcome to the site</div><p>{}</p><div>Call us</div>"
    pages = [(1, "http://a/x/1", ARTICLE), (2, "http://b/1", frame_line.format("First")), (3, "http://b/2", frame_line.format("Second")),
             (4, "http://c/1", "<p>Alone"), (5, None, None), (6, "http://d/", ""), (7, "http://d/", "<!-- open <p>a"), (8, "http://e/1", "a <b")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in html.extract_main_text(rows).collect()}
    assert got[1] == "A & B\n\nOne two three four\n\nx < y\n\nLast"
    assert (got[4], got[5], got[6], got[7], got[8]) == ("Alone", "", "", "", "a <b")
    assert got[2].endswith("First") or "First" in got[2]
    assert html.extract_main_text(rows.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        assert len(a) - len(html.without_shared(a, b)) == (brute.longest_common(a, b) if a and b else 0)


def test_pipeline_keeps_clean_documents(spark, sf):
    documents = queries.table(spark, sf, "documents")
    clean = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_toxic(spark, documents, sf), sf)
    clean = corpus_pipeline.drop_contaminated(spark, clean, sf)
    assert clean.columns == documents.columns and 0.75 * documents.count() < clean.count() < documents.count()
    mixed = corpus_pipeline.mix(spark, clean, sf)
    shards = corpus_pipeline.shard(spark, mixed, sf)
    assert mixed.columns == documents.columns and shards.count() == mixed.count()


def test_broken_pages_take_one_pass(spark):
    """Made-up pages of a megabyte whose tags are never closed."""
    pages = {"<nav>" * 200_000: 0, "<!--" * 250_000: 0, "<b>" * 300_000 + " two words": 2, "<div>" * 100_000 + "</nav>" * 80_000 + "end": 1,
             "<head>" * 170_000: 0, "one <!-- a < b --> two <nav>no</nav><script>no < no</script> three": 3, "": 0}
    frame = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "page_id long, html string")
    start = time.monotonic()
    found = frame.select("page_id", queries.count_page_words(F.col("html")).alias("n")).collect()
    assert [r.n for r in sorted(found)] == list(pages.values())
    for page in pages:
        html.text_blocks(page)
    assert time.monotonic() - start < 60  # hours, if every tag looked through the rest of its page
