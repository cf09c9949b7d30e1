"""The corpus operators on small made-up tables with odd rows, against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import (families, language_crf, minhash_forest, mixing, multi_index, packing, personal_data, piece_counts,
                           quality, stable_hashing, token_store)
from feedpulse.llm.columnar import bytes_matrix

# The last two columns clash with names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, family string, part string"
WORDS = "red blue green stone river cloud music paper light house winter summer garden window bread".split()


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, "x", None) for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    source = random.Random(4)
    base = [" ".join(source.choices(WORDS, k=60)) for _ in range(12)]
    texts = [*base, base[0], base[0].upper(), base[1] + " extra", base[2].replace("red", "odd", 1), None, "", " \n", "one two",
             "one two", "12 34", " ".join(source.choices(WORDS, k=3000))]
    return _documents(spark, [(i * 3 + 1, t, ("en", "de", None)[i % 3], (None, "a", "b", "é")[i % 4])
                              for i, t in enumerate(texts)])


@pytest.fixture(scope="module")
def empty(spark):
    return _documents(spark, [])


def _classes(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_documents(docs, empty):
    sets = {}
    for row in docs.collect():
        words = "".join(c.lower() if c.isascii() else c for c in row["text"] or "").split()
        sets[row["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    want = _classes(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = minhash_forest.near_duplicate_classes(docs, width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(set(want.values())) < len(want) - 3
    assert minhash_forest.near_duplicate_classes(empty).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    pieces = packing.pack_documents(docs, capacity=128).toPandas()
    lengths = pieces.groupby("doc_id").length.sum()
    index = token_store.store_token_ids(docs).toPandas().set_index("doc_id").sort_index()
    assert (lengths == index.n_tokens).all()
    assert (index.start == index.n_tokens.cumsum() - index.n_tokens).all()
    for _, row in pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert (row.offset == row.length.cumsum() - row.length).all() and row.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= -(-lengths.sum() // 128) + 1
    assert packing.pack_documents(empty).count() == token_store.store_token_ids(empty).count() == 0


def test_fullest_combination_matches_brute_force():
    source = random.Random(5)
    for _ in range(200):
        counts = {source.randint(1, 30): source.randint(1, 3) for _ in range(5)}
        room = source.randint(1, 80)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest_combination(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_stored_documents_are_found_by_id(spark, docs, tmp_path):
    folder = f"{tmp_path}/ids"
    token_store.write_token_ids(docs, folder)
    rows = token_store.read_token_ids(spark, folder, [4, 49]).collect()
    assert sorted((r["doc_id"], r["ids"][-1]) for r in rows) == [(4, 2), (49, 2)]


def test_mix_meets_targets(spark, docs, empty):
    source = random.Random(6)
    rows = [(i, "w " * source.randint(1, 40), "en", source.choice(["a", "b", "c", "d", None])) for i in range(1500)]
    found = mixing.mix(_documents(spark, rows)).toPandas()
    names = dict((r[0], r[3]) for r in rows)
    found["source"] = [names[i] or "~" for i in found.doc_id]
    by = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.taken - by.target).abs().max() <= 40 and (by.target <= 2 * by["size"] + 1e-9).all()
    assert (found.taken <= 2 * found["size"]).all()
    uncapped = by[by.target < 2 * by["size"] - 1e-6]
    weights = dict(zip("abcd~", [5, 2, 1, 5, 2]))
    assert len({round(t / weights[s], 6) for s, t in uncapped.target.items()}) == 1
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert copies == {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    assert mixing.mixed_documents(docs).columns == docs.columns
    twice = docs.union(docs)
    assert mixing.mixed_documents(twice).count() == mixing.mix(twice).agg({"copies": "sum"}).first()[0]
    assert mixing.mix(empty).count() == 0


def test_mix_takes_the_nearest_offset(spark):
    """A lone source of unequal documents: no offset tried comes nearer to the target than the mix does."""
    sizes = [1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233]
    docs = _documents(spark, [(i, "w " * n, "en", "a") for i, n in enumerate(sizes)])
    target = 0.7 * sum(sizes)
    taken = mixing.mix(docs, total=0.7).agg({"taken": "sum"}).first()[0]
    sums = [sum(n * (int((i + 1) * 0.7 + k / 1000) - int(i * 0.7 + k / 1000)) for i, n in enumerate(sizes)) for k in range(1000)]
    assert taken in sums and abs(taken - target) == min(abs(s - target) for s in sums)


@pytest.fixture(scope="module")
def vectors(spark):
    random_ = np.random.default_rng(7)
    rows = random_.standard_normal((300, 16))
    rows[200:240] = rows[0] + 0.05 * random_.standard_normal((40, 16))
    rows[240:245] = rows[1]
    values = [list(map(float, r)) for r in rows]
    values += [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "vec_id long, embedding array<double>, family string")


def _cosines(vectors):
    rows = [r for r in vectors.orderBy("vec_id").collect()][:300]
    matrix = np.array([r["embedding"] for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix @ matrix.T


def test_near_duplicate_vectors(vectors):
    link = _cosines(vectors) >= 0.95
    np.fill_diagonal(link, False)
    want = _classes(range(300), lambda a, b: link[a, b]) if link.sum() < 50 else None
    rows = {r["vec_id"]: r for r in stable_hashing.near_duplicate_vectors(vectors).collect()}
    assert len(rows) == 305
    assert [rows[i]["n_links"] for i in range(305)] == [*link.sum(axis=1), 0, 0, 0, 0, 0]
    assert all(rows[i]["component_id"] == 0 for i in range(200, 240)) and rows[244]["component_id"] == 1
    assert want is None or {i: rows[i]["component_id"] for i in range(300)} == want
    assert stable_hashing.near_duplicate_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [0, 1])
def test_one_pair_joins_two_large_groups(spark, seed):
    """Two tight groups of vectors that only one pair links are one class."""
    random_ = np.random.default_rng(seed)
    one, other = np.linalg.qr(random_.standard_normal((64, 2)))[0].T
    first, leaning, back, second = (np.cos(a) * one + np.sin(a) * other for a in np.radians([0, 2.2, 19.8, 22]))

    def near(centre):
        return centre + 0.002 * random_.standard_normal((300, 64))

    rows = np.concatenate([near(first), [leaning], near(first), near(second), [back], near(second)])
    table = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    link = rows @ rows.T >= 0.95
    assert link[:601, 601:].sum() == 1
    found = {r["vec_id"]: r for r in stable_hashing.near_duplicate_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == (link.sum(axis=1) - 1).tolist()
    assert {r["component_id"] for r in found.values()} == {0}


def test_nearest_vectors_recall_and_ties(vectors):
    cosine = _cosines(vectors)
    np.fill_diagonal(cosine, -2)
    found = multi_index.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).toPandas()
    best = {q: set(np.lexsort((np.arange(300), -cosine[q].round(12)))[:5]) for q in range(0, 300, 10)}
    hits = sum(len(best[q] & set(group.vec_id)) for q, group in found.groupby("query_id"))
    assert hits >= 0.9 * 5 * len(best) and set(found.query_id) == set(best)
    tied = found[found.query_id == 240].sort_values("rank")
    assert tied.vec_id.tolist() == [1, 241, 242, 243, 244] and tied["rank"].tolist() == [1, 2, 3, 4, 5]
    assert multi_index.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert multi_index.nearest_vectors(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


def test_personal_data_and_pieces_keep_all_rows(docs, empty):
    assert personal_data.find_personal_data(docs).count() == piece_counts.count_pieces(docs).count() == docs.count()
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.exceptAll(docs).count() == 0
    assert personal_data.find_personal_data(empty).count() == piece_counts.count_pieces(empty).count() == 0


def test_languages_of_held_out_documents(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = language_crf.predict_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() >= 0.95
    odd = {r["doc_id"]: r for r in language_crf.predict_languages(docs).collect()}
    nothing = [r["doc_id"] for r in docs.collect() if not any(c.isalpha() for c in r["text"] or "")]
    assert len(odd) == docs.count() and all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in nothing)
    assert language_crf.predict_languages(empty).count() == 0


def test_forward_backward_matches_enumeration():
    from itertools import product
    random_ = np.random.default_rng(8)
    emissions, transitions = random_.standard_normal((7, 3)), random_.standard_normal((3, 3))
    got = language_crf.forward_backward(emissions, np.array([3, 4]), transitions)
    for start, size in ((0, 3), (3, 4)):
        total = np.zeros((size, 3))
        for path in product(range(3), repeat=size):
            weight = np.exp(sum(emissions[start + t, k] for t, k in enumerate(path))
                            + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            total[range(size), path] += weight
        assert np.allclose(got[start:start + size], total / total.sum(axis=1, keepdims=True))


def test_quality_keeps_clean_documents(spark, data_root, docs, empty):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{n}.parquet") for n in ("documents", "labels"))
    rows = quality.rate_quality(table, labels, most_labels=2000).join(labels, "doc_id").toPandas()
    clean = (rows["quality"].iloc[:, 1] == 1) & (rows.toxic == 0) if rows["quality"].ndim == 2 else None
    assert clean is not None and rows.kept[clean].mean() > 0.98 and rows.kept[~clean].mean() < 0.3
    unlabelled = quality.rate_quality(docs, labels.limit(0)).collect()
    assert len(unlabelled) == docs.count() and all(r["kept"] for r in unlabelled)
    assert quality.rate_quality(empty, labels).count() == 0


def test_all_rows_of_a_large_bucket_meet(spark):
    """The first and last rows of a bucket of 45,000 are compared, and so is a pair in one block."""
    size, pairs = 45_000, {0: 44_999, 20_000: 43_000, 7: 8}
    partner = {high: low for low, high in pairs.items()}
    rows = spark.range(size, numPartitions=8).select(
        F.lit(1).cast("long").alias("bucket"), "id", F.col("id").alias("family"),
        F.coalesce(*(F.when(F.col("id") == high, low) for high, low in partner.items()), "id").cast("long").alias("value"))
    rows = rows.withColumn("sketch", F.to_binary(F.lpad(F.hex("value"), 16, "0"), F.lit("hex"))).drop("value")
    found = families.links_in_buckets(rows, lambda column: bytes_matrix(column, 8).view(">i8").ravel().astype(np.int64),
                                      lambda some, more: some[:, None] == more[None, :])
    assert {tuple(sorted((r["u"], r["v"]))) for r in found.collect()} == set(pairs.items())


def test_one_insult_is_enough_on_labels_not_fitted_on(data_root):
    texts, labels = (pd.read_parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows = texts[["doc_id", "text", "lang"]].merge(labels, on="doc_id").dropna(subset=["text", "quality"])
    junk, toxic = rows["quality"] == 0, rows["toxic"] == 1
    fitted = np.array([crc32(str(i).encode()) % 2 == 1 for i in rows.doc_id])
    scorer = quality.Scorer(quality.fit(list(zip(rows.text[fitted], junk[fitted], toxic[fitted]))))
    tested = ~fitted & (rows.lang == "en")
    kept = np.array([scorer.evidence(text) >= 0 for text in rows.text[tested]])
    assert kept[toxic[tested]].mean() < 0.02 and kept[~(junk | toxic)[tested]].mean() > 0.99
