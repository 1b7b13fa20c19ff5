"""Token ids, filter overlaps and vector codes against the tokenizers library and brute force."""

import hashlib
import os
import random
import re
from array import array
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm import bpe, filter_audit, packing, vector_codes

rng = random.Random(11)
# Made-up texts: every document of the audit comes from one of these, so copies and all combinations of failures occur.
TEXTS = [None, "", " \t\n", "one", "ONE two", "a#b", *[" ".join(rng.choices(pool, k=n)) + end
         for pool in (["w%d" % k for k in range(400)], ["same", "few", "words"], ["LOUD", "Words", "x", "y%"])
         for n in (5, 199, 200, 450) for end in ("", " 50%", " ABCDEFGH" * 20)]]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_ids_and_decoded_text_are_the_library_s(spark, tokenizer):
    pieces = ["a", "aa", "b", "ing", "the", "The", "<|endoftext|>", "<|", "|>", "'s", "'", "É", "é", "é", "İ", "ß", "Σ", "ς", "1", "½",
              " ", "\t", "\n", "\r\n", " ", " ", "!", "...", "중", "한국", "🙂", "\x00", "\x1c", "​", "ǅ", "</w>", "_", "#"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3_000)]
    texts += ["".join(rng.choices("aabcdeinrst", k=rng.randint(1, 60))) for _ in range(2_000)] + [None, "", "a" * 50_000, "ab" * 9_999]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    encoded = rows.withColumn("ids", bpe.encode(F.col("text"), tokenizer)).withColumn("decoded", bpe.decode(F.col("ids"), tokenizer))
    library = Tokenizer.from_file(tokenizer)
    for row in encoded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(array("I", row.ids)) == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents(spark, tokenizer, tmp_path):
    texts = ["Hello world", None, "", "Hello world"]
    spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in bpe.encode_documents(spark, str(tmp_path)).collect())
    library = Tokenizer.from_file(tokenizer)
    encoded = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got == [(n, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                    hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()) for n, ids in enumerate(encoded)]


def test_matrix_holds_every_count(spark):
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(TEXTS)], "doc_id long, text string, word string").repartition(3)
    rows, words = {}, defaultdict(set)
    shards, columns = filter_audit.document_term_matrix(docs)
    for shard in shards.join(columns, "shard", "left").collect():
        for k, doc in enumerate(shard.documents):
            part = slice(shard.starts[k], shard.starts[k + 1])
            rows[doc.doc_id] = dict(zip([shard.columns[n] for n in shard.numbers[part]], shard.counts[part], strict=True))
            assert doc.word == "kept"
    for n, text in enumerate(TEXTS):
        counts = defaultdict(int)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or ""):
            counts[word] += 1
        assert sorted(rows[n].values()) == sorted(counts.values())
        for column in rows[n]:
            here = {w for w, c in counts.items() if c == rows[n][column]}
            words[column] = words[column] & here if column in words else here
    assert all(words.values()) and len(words) == len({w for t in TEXTS for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")})


def test_each_shard_has_a_file_of_its_own(spark):
    docs = spark.createDataFrame([(n, "some words") for n in range(6)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        shards, columns = filter_audit.document_term_matrix(docs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for table in (shards, columns):
        assert table.count() == 3 and table.groupBy(F.input_file_name()).count().count() == 3


def test_filter_audit_matches_brute_force(spark, tmp_path):
    docs = [(n, rng.choice(TEXTS), rng.choice(["a", "b", "", None])) for n in range(600)]
    docs += [docs[5], docs[9], (None, TEXTS[3], "a"), (None, TEXTS[3], "a")]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for n in range(0, 600, 2)] + [(None, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    first = {}
    for n, text, _ in docs:
        if n is not None:
            first[text or ""] = min(n, first.get(text or "", n))
    known, parts = {n: (q == 1, t == 1) for n, q, t in labels if n is not None}, defaultdict(list)
    for n, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": n is not None and first[text] < n}
        parts[source or ""].append(({k for k, bad in fails.items() if bad}, *known.get(n, (False, False))))
    want = set()
    for part, rows in parts.items():
        found, totals = [], defaultdict(int)
        for order in permutations("ABCDE"):
            alive = rows
            for step, name in enumerate(order, 1):
                removed, failing = [r for r in alive if name in r[0]], sum(name in r[0] for r in rows)
                alive = [r for r in alive if name not in r[0]]
                totals[name] += len(removed)
                found.append((name, (part, "".join(order), step, len(alive), len(removed), failing - len(removed), sum(r[0] == {name} for r in rows),
                                     sum(r[1] for r in removed), sum(r[2] for r in removed))))
        want |= {(*line, totals[name]) for name, line in found}
    got = [tuple(r) for r in filter_audit.audit_documents(spark, str(tmp_path)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_trees_find_the_nearest_entry():
    draws = np.random.default_rng(3)
    for _ in range(200):
        points, size = draws.integers(-20, 21, (draws.integers(1, 500), 3)), int(draws.integers(1, 70))
        book = draws.integers(-20, 21, (size, 3))
        tree = vector_codes.Tree(points, int(draws.integers(1, 65)))
        starts, ends, numbers, single = vector_codes.assign(tree, book)
        for start, end, number in zip(starts, ends, numbers, strict=True):
            single[start:end] = number
        assert (single == ((points[tree.order][:, None] - book)**2).sum(axis=2).argmin(axis=1)).all()


def test_vector_codes_match_brute_force(spark, tmp_path):
    draws = np.random.default_rng(4)
    vectors = [draws.normal(0, 0.2, 32).astype(np.float32).tolist() for _ in range(300)]
    rows = [(n, v, n % 4 or None) for n, v in enumerate([*vectors, *[vectors[7]] * 200])]
    odd = [(900, None, 1), (901, [None] * 32, 1), (902, [float("nan")] * 32, 2), (903, [float("inf")] + [0.0] * 31, None)]
    spark.createDataFrame([*odd, *rows], "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    parts = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()
    for again in range(3):
        codes = np.stack([((parts[:, p, None] - books[p])**2).sum(axis=2).argmin(axis=1) for p in range(16)], axis=1)
        for p, entry in np.ndindex(16, 64) if again < 2 else ():
            if (own := codes[:, p] == entry).any():
                books[p, entry] = parts[own, p].sum(axis=0) // own.sum()
    errors = sum(((parts[:, p] - books[p][codes[:, p]])**2).sum(axis=1) for p in range(16))
    labels = defaultdict(int)
    for row, error in zip(rows, errors.tolist(), strict=True):
        labels[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(r[0], "".join(f"{c:02x}" for c in code), e, labels[r[2]], digest) for r, code, e in zip(rows, codes.tolist(), errors.tolist(), strict=True)]
    assert sorted(tuple(r) for r in vector_codes.compress_embeddings(spark, str(tmp_path)).collect()) == want


def test_empty_tables_and_short_vectors(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.judge_documents(none, labels), "ABCDE", ["good_lost", "toxic_lost"]).count() == 0
    assert none.select(bpe.decode(bpe.encode(F.col("text"), tokenizer), tokenizer)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, vector array<long>, code string")
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
    few = spark.createDataFrame([(1, [5, 6, 7], "x", 1), (2, [5], "y", 2), (3, [], "z", 3)], "vec_id long, vector array<long>, code string, error int")
    got = vector_codes.encode_vectors(few, vector_codes.fit_codebooks(few, 2)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(1, "0000", 0), (2, "0101", 0), (3, "0201", 0)]
