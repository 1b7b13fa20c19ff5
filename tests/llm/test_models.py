"""URL rules, quality scores, vector search, benchmark leaks and the pipeline."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazardlake.llm import decontamination, quality, url_filter, vector_search

rng = random.Random(9)


def test_urls_match_brute_force(spark):
    hosts = ["a.org", "b.a.org", "x.net", "net", "a.org.net", "xa.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en?q=://a.org/", "/english#x")] + [None, "", "a.org/en", "HTTP://B.A.ORG/en/"]
    listed = [("a.org", "/en", "block"), ("org", "/", "allow"), ("net", "/en/", "block"), ("b.a.org", "", "allow")]
    listed += [(f"h{n}.example", "/", "block") for n in range(5000)]
    pages = spark.createDataFrame([(n, u, "old", "kept") for n, u in enumerate(urls)], "page_id long, url string, verdict string, best string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, spark.createDataFrame(listed, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for n, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:end].lower(), rest[end:]
        path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
        fits = [(-len(h + p), h + p, v) for h, p, v in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[n] == (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_quality_on_held_out_texts(spark):
    # Made-up prose, and made-up junk in capitals.
    good = [" ".join(rng.choices(["river", "level", "rain", "gauge", "and", "the", "rises"], k=60)) for _ in range(200)]
    bad = [" ".join(rng.choices(["BUY!!", "NOW$$", "CHEAP%%", "WIN###"], k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = docs.where("doc_id < 400 AND doc_id % 4 > 0").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()}
    assert all((scores[n] > 0.5) == (n < 200) for n in range(0, 400, 4)) and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_quality_model(docs, labels.where("quality = 1")).prior == 1.0
    assert quality.fit_quality_model(docs, labels.limit(0)).prior == 0.5


@pytest.mark.parametrize("k", [1, 5])
def test_search_matches_brute_force(spark, k):
    points = np.random.default_rng(1).integers(-40, 40, (700, 6))
    points[100:400] = points[100]
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(900, [3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k).collect()}
    full = {n: np.pad(v, (0, 6 - len(v))) for n, v in rows}
    for q in (n for n in full if n % 50 == 0):
        best = sorted((-int(full[q] @ v), n) for n, v in full.items() if n != q)[:k]
        assert [got[q, r + 1] for r in range(k)] == [(n, -s) for s, n in best]


def test_search_splits_queries_of_equal_vectors(spark, monkeypatch):
    whole = vector_search._search_block

    def bounded(k):
        run = whole(k)

        def search(asked, data):
            assert len(asked) < 150
            return run(asked, data)

        return search

    monkeypatch.setattr(vector_search, "SENT_ROWS", 64, raising=False)
    monkeypatch.setattr(vector_search, "_search_block", bounded)
    vectors = spark.createDataFrame([(n, [3, 4]) for n in range(600)], "vec_id long, vector array<long>")
    got = vector_search.top_matches(vectors, vectors, 2).collect()
    assert {tuple(r) for r in got} == {(n, r + 1, v, 25) for n in range(600) for r, v in enumerate([v for v in range(3) if v != n][:2])}


def test_search_scores_equal_vectors_in_slices():
    points = np.ones((30_000, 2))
    tracemalloc.start()
    scores, ids = vector_search.search_trees(points[:1000], np.arange(1000), np.full(1000, -np.inf), points, np.arange(30_000), 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (scores == 2).all() and ids[:, 0].tolist() == [1] + [0] * 999
    assert peak < 100e6


def test_search_with_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_matches(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_leaks_and_paraphrases(spark):
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=7)) for _ in range(4000)]
    items = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(60)]
    texts[7] += ". " + items[3].upper() + "! " + texts[8]
    changed = items[5].split()
    changed[2::6] = ["other"] * len(changed[2::6])
    texts[11] = texts[11][:900] + " " + " ".join(changed) + " " + texts[12]
    docs = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(7, 3), (11, 5)}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_a_third_of_the_passages(spark):
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=7)) for _ in range(4000)]
    items = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)]
    texts = [" ".join(rng.choices(vocabulary, k=30)) + (" " + items[4] if n % 3 == 0 else "") for n in range(1500)]
    leaks = decontamination.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(n, 4) for n in range(0, 1500, 3)}


def test_leaks_of_thousands_of_items(spark):
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=7)) for _ in range(4000)]
    items = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(3000)]
    texts = [" ".join(f"{' '.join(rng.choices(vocabulary, k=35))} {item}" for item in items[n::100]) for n in range(100)]
    leaks = decontamination.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(n % 100, n) for n in range(3000)}


def test_leaks_of_long_items(spark):
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=7)) for _ in range(4000)]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (20, 100, 400, 600, 1500)]
    texts = [" ".join([*rng.choices(vocabulary, k=77), item, *rng.choices(vocabulary, k=500)]) for item in items]
    texts += [" ".join(item.split()[: len(item.split()) // 2]) for item in items]
    leaks = decontamination.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(n, n) for n in range(5)}


def test_leaks_of_short_items(spark):
    # Made-up questions and answers.
    benchmark = [(0, "Which gauge is highest?", "Gauge nine"), (1, "Name the longest river.", None), (2, "?!", None)]
    texts = ["Q: which gauge is highest? A: gauge nine.", "Which gauge is highest? Nobody knows.", "Nine asked which is the highest gauge.",
             "They said: name the longest river!", "Name the river, the longest."]
    leaks = decontamination.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame(benchmark, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id, r.overlap) for r in leaks.collect()} == {(0, 0, 1.0), (3, 1, 1.0)}


def test_common_subsequence():
    masks = decontamination._masks([b"a", b"b", b"a", b"c"])
    assert decontamination.common_length(masks, 4, [b"b", b"x", b"a", b"a", b"c"]) == 3


def test_stages_tell_texts_of_one_id_apart(spark, tmp_path):
    # Made-up texts: a third row shares its doc_id with a copy, but not its text.
    copied, unique, item = (" ".join(rng.choices([f"w{n}" for n in range(500)], k=60)) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(3, copied), (7, copied), (7, unique), (7, unique), (None, item)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text != item) == [(3, copied), (7, unique)]
    leaky = spark.createDataFrame([(7, unique), (7, item), (8, None), (8, unique)], "doc_id long, text string")
    kept = corpus_pipeline.drop_leaks(spark, leaky, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(7, unique), (8, ""), (8, unique)]


def test_repeated_queries_are_searched_once(spark):
    vectors = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (1, [3, 0]), (2, [2, 0]), (2, [2, 0])], "vec_id long, vector array<long>")
    found = vector_search.top_matches(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 3), (2, 2, 2), (3, 2, 2)]


def test_pipeline_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("bands", F.lit(1)).withColumn("_x", F.lit(None).cast("string"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
        assert 0.7 * before < after.count() <= before, name
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
