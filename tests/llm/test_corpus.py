"""Corpus operators against brute force on small tables with odd rows. All texts are made up for these tests."""

import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from squadstats.llm import decontaminate, language, mixing, quality, sharding, simhash, substrings, toxicity, vectors
from squadstats.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, size string"


def documents(spark, texts, sources=("a", None)):
    """Documents with the given texts and two columns named like working columns."""
    rows = [(i, text, "x", sources[i % len(sources)], "own row", "own size") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(25)]
    return [None, "", " \n", "w1", *texts, texts[0], texts[0], texts[3] + " " + texts[4], "w2 " * 3000]


def test_components_of_chain_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(5, 100), (101, 5), (5, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 10 for i in range(11, 31)} | {100: 5, 101: 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_close_fingerprints_equal_all_pairs(spark):
    rng = random.Random(1)
    prints = {0, -1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for bits in range(6):
            flipped = centre
            for bit in rng.sample(range(64), bits):
                flipped ^= 1 << bit
            prints.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = {frozenset((r.a, r.b)) for r in simhash.close_fingerprints(table).collect()}
    mask = (1 << 64) - 1
    assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d", "a b c d", None, "", "other words stand here"])
    kept = simhash.keep_one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_repeated_passages_equal_brute_force(spark):
    texts, window = made_up_texts(), 7
    words = [(t or "").split() for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    expected = {}
    for doc_id, found in enumerate(words):
        drop = set()
        for i in range(len(found) - window + 1):
            if counts[tuple(found[i : i + window])] > 1:
                drop.update(range(i, i + window))
        expected[doc_id] = (" ".join(w for i, w in enumerate(found) if i not in drop), len(found), len(drop))
    # A sketch far too small must not change the result.
    for bits in (27, 15):
        kept = substrings.drop_repeated_passages(documents(spark, texts), window_words=window, sketch_bits=bits)
        assert {r.doc_id: tuple(r.kept) for r in kept.collect()} == expected


def test_benchmark_passages_in_blocks(spark):
    items = [(1, "one two three four five"), (2, "SIX"), (3, None), (None, "seven eight"), (1, "one two three four five")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, ["x ONE-two, three y six", "seven eight", None, "two three four five", "one two"])
    for block_bytes in (1_000_000, 8):
        marked = decontaminate.mark_benchmark_passages(docs, benchmark, window_words=3, block_bytes=block_bytes)
        found = {r.doc_id: (r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in marked.collect()}
        assert found == {0: (6, 4, ["1", "2"]), 1: (2, 2, []), 2: (0, 0, []), 3: (4, 4, ["1"]), 4: (2, 0, [])}
    assert decontaminate.mark_benchmark_passages(docs, benchmark.limit(0)).where("passages.n_hit > 0").isEmpty()


def test_mixture_reaches_targets(spark):
    texts = ["w " * (1 + i % 9) for i in range(3000)]
    docs = documents(spark, texts, ("a", "a", "a", "b", None))
    taken = mixing.copies_to_take(docs, mixing.word_count(F.col("text")), rows_per_cell=50)
    sums = taken.groupBy("source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("mix.copies") * F.col("mix.size")).alias("taken"), F.max("mix.copies").alias("most")
    )
    for row in sums.collect():
        assert abs(row.taken - row.target) < 0.02 * row.target and row.most <= 3
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.where("size != 'own size'").isEmpty()
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark, ["t"] * 1003).unionByName(documents(spark, [None]))
    shards = {}
    for row in sharding.assign_shards(docs, 8).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, shards.values())) == [125] * 4 + [126] * 4
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharding.assign_shards(docs.limit(0), 8).isEmpty()


def test_slack_limits_movement(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    eight = sharding.assign_shards(keys, 8, slack=0.25).select("doc_id", F.col("shard").alias("before"))
    moved = eight.join(sharding.assign_shards(keys, 9, slack=0.25), "doc_id").where("before != shard").count()
    assert moved < 0.35 * 20_000


def test_vector_links_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in base[i % 12]], i % 2) for i in range(150)]
    rows += [(150, rows[0][1], 0), (151, None, 0), (152, [0.0] * 8, 0), (153, [float("nan")] * 8, 0), (154, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5

    near = {i: {j for j, w, m in rows[:151] if j != i and m == k and cosine(v, w) >= 0.93} for i, v, k in rows[:151]}
    group = {i: i for i, _, _ in rows}
    for _ in rows:
        for i in near:
            group[i] = min([group[i], *(group[j] for j in near[i])])
    found = vectors.link_vectors(table, block_rows=20).collect()
    assert {r.vec_id: tuple(r.links) for r in found} == {i: (len(near.get(i, ())), group[i]) for i, _, _ in rows}


def test_tiles_connect_what_one_matrix_connects():
    rng = random.Random(4)
    vectors_of = [[rng.gauss(i % 9, 0.6) for _ in range(3)] + [4.0] for i in range(90)]
    rows = [{"node": i, "vector": v, "copies": 1 + i % 2, "member": member} for i, v in enumerate(vectors_of) for member in (True, False)]

    def found(tile_rows):
        pairs = vectors.join_block(pd.DataFrame(rows), 0.995, tile_rows)
        group = list(range(90))
        for _ in group:
            for a, b in zip(pairs["node"], pairs["reaches"]):
                group[a] = group[b] = min(group[a], group[b])
        return group, pairs.groupby("node")["links"].sum().to_dict()

    whole = found(1_000)
    assert 1 < len(set(whole[0])) < 60
    assert found(7) == found(20) == whole


def test_vectors_sharing_an_id_are_apart(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (0, [0.01, 1.0], 0), (None, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = vectors.link_vectors(table).collect()
    assert sorted((tuple(r.embedding), *r.links) for r in found if r.vec_id is not None) == [
        ((0.0, 1.0), 2, 0),
        ((0.0, 1.0), 2, 0),
        ((0.01, 1.0), 2, 0),
        ((1.0, 0.0), 0, 1),
    ]
    assert vectors.link_vectors(table.limit(0)).isEmpty()


def labelled(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["lorem", "ipsum", "dolor", "amet"], k=30)) for _ in range(120)]
    marked = [t + " grolk" if i % 3 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id bigint, marked int")
    return documents(spark, marked), labels


def test_rare_toxic_texts_are_learnt_with_a_small_calibration(spark):
    texts = [f"lorem amet ipsum {'grolk' if i % 100 == 0 else 'dolor'} {i % 7}" for i in range(2_000)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", docs.text.contains("grolk").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, calibration_rows=20)
    found = toxicity.score_toxicity(docs, model).where("toxicity >= 0.5").select("text").distinct().collect()
    assert found and all("grolk" in r.text for r in found)
    assert toxicity.score_toxicity(docs, model).where("toxicity >= 0.5").count() == 20


def test_toxicity_finds_a_single_word(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit_toxicity(docs, labels, label="marked")
    scores = toxicity.score_toxicity(documents(spark, ["lorem amet ipsum", "lorem grolk ipsum", None]), model).collect()
    assert [r.toxicity >= 0.5 for r in sorted(scores)] == [False, True, False]
    nothing = toxicity.fit_toxicity(docs, labels.limit(0), label="marked")
    assert toxicity.score_toxicity(docs, nothing).where("toxicity >= 0.5").isEmpty()


def test_quality_rules_tell_shouting_apart(spark):
    texts = [("CALM " if i % 2 else "calm ") * (3 + i % 5) for i in range(80)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id bigint, quality int")
    model = quality.fit_quality_rules(documents(spark, texts), labels)
    scores = quality.score_quality(documents(spark, ["quiet words", "LOUD WORDS", None, ""]), model).collect()
    by_id = {r.doc_id: r.quality_score for r in scores}
    assert by_id[0] >= 0.5 > by_id[1] and by_id[2] == by_id[3]


def test_language_and_texts_without_letters(spark):
    rows = [(i, *(("the weather then", "en") if i % 2 else ("der wagen und", "de"))) for i in range(40)]
    fitted = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = language.identify_language(documents(spark, ["then the", "und der", None, "12 !?", "—"]), fitted).collect()
    assert [r.language.language for r in sorted(found, key=lambda r: r.doc_id)] == ["en", "de", "und", "und", "und"]


def test_an_empty_language_name_is_one_language_of_many(spark):
    rows = [(i, *(("the weather then", "en") if i % 2 else ("der wagen und", "de"))) for i in range(40)]
    rows.append((40, "quixa zolpi", ""))
    fitted = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = language.identify_language(documents(spark, ["then the", "und der", "zolpi"]), fitted).collect()
    assert [r.language.language for r in sorted(found, key=lambda r: r.doc_id)] == ["en", "de", ""]


def test_a_rare_language_has_its_own_bound_of_rejection(spark):
    copies = spark.range(12_000).select("id", F.lit("the weather then").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(i, f"der wagen {'und ' * i}", "de") for i in range(10)], copies.schema)
    fitted = language.fit_languages(copies.union(rare))
    found = language.identify_language(rare.select("text"), fitted).collect()
    assert [(r.language.language, r.language.accepted) for r in found] == [("de", True)] * 10
