"""Corpus jobs and the pipeline over stored tables, against plain Python. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from squadstats.llm import queries

CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
TABLES = {
    # Two columns more than usual, named like working columns.
    "documents": "doc_id bigint, text string, lang string, source string, row string, size string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def rows_of_tables():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "Amé") for b in ("em", "um", "or", "it", "a")]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(60)]
    item = " ".join(rng.choices(words, k=20))
    texts += [f"{texts[i]}\n{passage} {texts[i + 1]}" for i in range(3)]
    # Only A-Z have small letters here, so the accented one stays.
    shouted = "".join(c.upper() if c.isascii() else c for c in item)
    texts += [f"{texts[5]} {shouted}-{texts[6]}", f"x {item}", item[: len(item) // 2], "short ITEM, here"]
    texts += [None, None, "", " \t\n", "...", texts[0], texts[0], texts[1] + " end", texts[2].upper(), "\x1f one\x85word ", "go " * 4000]
    texts += [f"BUY {'NOW!!! $$$ ' * rng.randint(5, 20)}" for _ in range(20)]
    sources = ["a", "a", "a", "b", None, "c", "d"]
    documents = [(i, t, "x" if i % 9 else None, sources[i % 7], "own row", "own size") for i, t in enumerate(texts)]
    labels = [(i, int(not (t or "").startswith("BUY")), int("$" in (t or ""))) for i, t in enumerate(texts) if i % 5 or i > 80]
    vectors = [(i, [rng.gauss(i % 3, 0.3) for _ in range(6)], i % 2) for i in range(40)] + [(40, None, 1), (41, [0.0] * 6, None)]
    benchmark = [(1, item), (2, "Short item"), (3, None), (10, ""), (None, item), (4, "never found anywhere"), (1, item)]
    return {"documents": documents, "benchmark": benchmark, "labels": labels, "embeddings": vectors}


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="squadstats-corpus-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, rows_of_tables())


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] for row in rows_of_tables()["documents"]}


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards_hold_every_document_once(spark, folder, texts):
    rows = queries.even_shards(spark, folder).collect()
    sizes = {i: (len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == sizes and len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_benchmark_passages_equal_a_plain_search(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))

    expected = {}
    for doc_id, text in texts.items():
        found, hit, items = words(text), set(), set()
        for item_id, item_text in rows_of_tables()["benchmark"]:
            item = words(item_text)
            size = min(13, len(item))
            for window in [item[i : i + size] for i in range(len(item) - size + 1)] if item else []:
                for at in range(len(found) - size + 1):
                    if found[at : at + size] == window:
                        hit.update(range(at, at + size))
                        items.update([] if item_id is None else [str(item_id)])
        digest = sha256(",".join(sorted(items)))
        expected[doc_id] = (len(found), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(found))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_passages(spark, folder).collect()} == expected
    assert sum(row[-1] for row in expected.values()) == 3


def test_passages_are_removed_as_by_a_plain_search(spark, folder, texts):
    words = {i: plain_words(t) for i, t in texts.items()}
    counts = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for doc_id, found in words.items():
        drop = {j for i in range(len(found) - 34) if counts[tuple(found[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id] = (len(found), len(drop), sha256(" ".join(w for i, w in enumerate(found) if i not in drop)))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_fingerprints_and_groups_equal_all_pairs(spark, folder, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = plain_words((text or "").translate(CAPITALS))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_near_duplicates(spark, folder).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_mixture_meets_targets_worked_out_by_hand(spark, folder, texts):
    sources = {row[0]: row[3] for row in rows_of_tables()["documents"]}
    sizes, held = {i: len(plain_words(t)) for i, t in texts.items()}, Counter()
    for i, size in sizes.items():
        held[sources[i]] += size
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    targets, total = {}, sum(held.values())
    while len(targets) < len(held):
        open_sources = [s for s in held if s not in targets]
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_sources)
        full = {s: 3 * held[s] for s in open_sources if left * weights[s] / weight > 3 * held[s]}
        targets |= full or {s: left * weights[s] / weight for s in open_sources}
    taken = Counter()
    for r in queries.source_mixture(spark, folder).collect():
        source = sources[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], held[source]) and r.target == pytest.approx(targets[source])
        assert r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(size for i, size in sizes.items() if sources[i] == source)


@pytest.mark.parametrize(
    "job, truth", [(queries.text_quality, "quality"), (queries.text_toxicity, "toxic"), (queries.text_language, "lang")]
)
def test_held_out_texts_are_told_apart(spark, data_root, job, truth):
    tables = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{tables}/{'documents' if truth == 'lang' else 'labels'}.parquet").select("doc_id", truth)
    scored = job(spark, tables)
    guess = "lang_pred" if truth == "lang" else "predicted"
    right = scored.where("held_out").join(known.dropna(), "doc_id").agg(F.avg((F.col(guess) == F.col(truth)).cast("int")), F.count("*")).first()
    assert right[0] > 0.95 and right[1] > 50


def test_pipeline_drops_what_it_should(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.where("row != 'own row' or size != 'own size'").isEmpty()
        kept[name] = {r.doc_id for r in left.select("doc_id").collect()}
    everything = set(texts)
    assert {i for i, t in texts.items() if "$" in (t or "")} <= everything - kept["quality"]
    copies = [i for i, t in texts.items() if t == texts[0]]
    assert len(copies) == 3 and kept["near_duplicates"] & set(copies) == {0}
    flagged = {r.doc_id for r in queries.benchmark_passages(spark, folder).where("contaminated").collect()}
    assert kept["decontamination"] == everything - flagged
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert {r.doc_id for r in result.collect()} <= kept["quality"] & kept["near_duplicates"] & kept["decontamination"]


def test_empty_tables_give_no_rows(spark):
    nothing = write_tables(spark, dict.fromkeys(TABLES, []))
    jobs = [
        queries.even_shards, queries.repeated_passages, queries.benchmark_passages, queries.license_findings,
        queries.source_mixture, queries.text_toxicity, queries.similar_embeddings, queries.text_quality,
        queries.text_language, queries.simhash_near_duplicates, queries.aligned_tokens, queries.encoded_pieces,
        queries.whitened_embeddings, corpus_pipeline.run,
    ]
    assert [job.__name__ for job in jobs if not job(spark, nothing).isEmpty()] == []
