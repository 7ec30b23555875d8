"""Text operators against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination, jaccard_join, licence_texts, licences, packing, personal_data, pseudo_likelihood, quality, sharding, toxicity, warc
from starmart.llm.words import word_hashes

WORDS = [f"word{i}" for i in range(400)]
PROSE = " ".join(WORDS[:120])
# Made-up texts: copies, near copies, a quoted passage, blanks, symbols, one very long word, nulls.
TEXTS = [PROSE, PROSE, PROSE.upper(), " ".join(WORDS[:115] + ["changed"]), " ".join(WORDS[200:400]), "", None, "one two", "one  two",
         "*** $$$ ###", "x" * 200_000, " ".join(WORDS[300:330]) + "\nhello there", "same line\nsame line\nsame line", PROSE + " a@b.org"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 2}", "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, 0)],
                                 "doc_id bigint, text string, source string, node string, n bigint")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert jaccard_join.near_duplicate_groups(docs.where("false")).count() == 0


def test_packing_covers_every_token_once(docs):
    rows = packing.pack_documents(docs, size=64, with_ids=True).toPandas()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert all(zlib.crc32(np.asarray(ids, "<u4").tobytes()) == code for ids, code in zip(rows.ids, rows.ids_crc32))
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "y")],
                                  "page_id bigint, url string, html string")
    folder = f"{scratch_dir}/archives"
    index = warc.write_archives(pages, folder)
    found = {r.record: r for r in warc.read_archives(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload) for k, r in found.items()} == {
        "1": ("response", None, "<p>é</p>"), "2": ("revisit", "1", None), "3": ("response", None, ""), "4": ("revisit", "3", None), "5": ("response", None, "y")}
    assert [r.record for r in warc.read_archives(index.where("record = '5'"), folder).collect()] == ["5"]


def test_leaks_match_exact_containment(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[300:330])), (2, " ".join(WORDS[10:40])), (3, "one two"), (4, None), (5, "not in any of the texts")],
                                  "item_id int, text string")
    expected = {(d.doc_id, i.item_id) for d in docs.collect() for i in items.collect()
                if shingle_set(i.text) and 100 * len(shingle_set(i.text) & shingle_set(d.text)) >= 75 * len(shingle_set(i.text))}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == expected
    kept = decontamination.remove_leaked(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({d for d, _ in expected} - {None})


def test_strict_spans_and_masking(spark):
    # Made-up addresses and numbers.
    rows = spark.createDataFrame([(1, "é😀 a@b.org 1.2.3.4, 4111 1111 1111 1111 +1 (555) 123-4567."), (2, "1.2.3.999 4111111111111112 +12 34"), (3, None)], "doc_id int, text string")
    model = personal_data.SpanModel()
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows, model=model).collect()}
    assert found[1].spans == "email:3:10,ip:11:18,card:20:39,phone:40:57"
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == found[3].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows, model=model).collect()}
    assert masked[1] == "é😀 <email> <ip>, <card> <phone>." and masked[3] is None


def test_shards_are_even_and_gapless(docs):
    rows = sharding.proportional_shards(docs, 3).toPandas()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(rows) == docs.count()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))


def test_quality_measures(docs):
    found = {r.doc_id: r for r in quality.document_quality(docs).collect()}
    assert found[0].kept and not found[0].base_failed and not found[5].kept and not found[6].kept
    assert (found[12].n_dup_lines, found[12].n_repeat_words, found[9].n_symbols) == (2, 6, 9)
    assert quality.keep_good(docs).columns == docs.columns


def test_toxicity_finds_held_out_texts(spark):
    # Made-up texts: every third one is marked by an insult.
    rows = [(i, " ".join(WORDS[i % 50:i % 50 + 30]) + (" idiot scum idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, None)], "doc_id bigint, text string, toxic int")
    found = toxicity.score_toxicity(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out and toxic is not null")
    assert found.where("predicted = toxic").count() >= 0.9 * found.count()


def test_masked_model_prefers_the_order_it_learned(spark):
    table = spark.createDataFrame([(i, " ".join(WORDS[:8] * 40)) for i in range(40)] + [(100, " ".join(reversed(WORDS[:8] * 40))), (101, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in pseudo_likelihood.score_pseudo_likelihood(table).collect()}
    assert found[0].per_word > found[100].per_word and found[101].per_word is None


def test_every_word_is_a_training_target_once():
    texts = ["one", "two words", None, *(" ".join(WORDS[i:i + 21]) for i in range(40))]
    none = np.empty(0, np.uint64), np.empty(0, np.int64)
    trained = [batch["n"][0].as_py() for turn in range(pseudo_likelihood.ROUNDS) for batch in pseudo_likelihood._train(
        iter([pa.record_batch({"text": texts[:4]}), pa.record_batch({"text": texts[4:]})]), *none, pseudo_likelihood._new_weights(), turn)]
    assert sum(trained) == sum(len((text or "").split()) for text in texts)


def test_training_step_follows_the_slope_of_the_likelihood():
    random = np.random.default_rng(1)
    number, around = random.integers(0, 300, 50), random.integers(0, 300, (4, 50))
    weights = pseudo_likelihood._new_weights().astype(np.float64)
    moved, speed = weights.copy(), np.full(len(weights), 1e12)  # so large that every step is the slope, scaled by 1e-6
    pseudo_likelihood.train_step(moved, speed, number, around, rate=1.0)
    slopes = (weights - moved) * 1e6
    for at in [*np.argsort(-abs(slopes))[:5], *random.choice(np.flatnonzero(slopes), 20)]:
        up, down = weights.copy(), weights.copy()
        up[at] += 1e-2
        down[at] -= 1e-2
        change = (pseudo_likelihood.log_chances(down, number, around).mean(dtype=float) - pseudo_likelihood.log_chances(up, number, around).mean(dtype=float)) / 2e-2
        assert abs(change - slopes[at]) < 1e-3


def test_rare_words_weigh_by_their_own_counts(spark):
    hashes = word_hashes(pa.array([" ".join(f"rare{i}" for i in range(1100))]))[0] % np.uint64(pseudo_likelihood.SHARED)
    same = next(np.flatnonzero(hashes == h) for h in hashes if (hashes == h).sum() > 1)
    once, often = f"rare{same[0]}", f"rare{same[1]}"
    frequent = " ".join(f"frequent{i}" for i in range(pseudo_likelihood.FREQUENT))
    rows = [(i, frequent) for i in range(5)] + [(10, once), (11, often), (12, often), (None, often), (13, None)]
    found = {r.doc_id: r for r in pseudo_likelihood.score_pseudo_likelihood(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(found) == 10 and found[13].n_words == 0 and found[13].log_likelihood == 0
    assert found[11].log_likelihood == found[None].log_likelihood
    assert abs(found[11].log_likelihood - found[10].log_likelihood - np.log(3)) < 1e-4


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "print(1)"), ("a/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
                                   ("a/c/d/y.py", None), ("z.py", ""), (None, "text")], "path string, text string")
    found = {r.path: (r.licence, r.stated_in) for r in licences.scan_licences(files).collect()}
    assert found["a/b/x.py"] == ("MIT", "a") and found["a/c/d/y.py"] == ("Apache-2.0", "a/c") and found["z.py"] == (None, None)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1), (3, 1), (4, 1)]])
def test_without_labels_of_both_classes_scores_are_low(docs, spark, labels):
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert len(found) == docs.count() and all(r.score < 0.5 and r.predicted == 0 for r in found)


def test_licences_are_told_apart_by_whole_texts_and_headers(spark):
    def comment(text):
        return "".join(f"# {line}\n" for line in text.split("\n")) + "import os\n"

    wording = licence_texts.TEMPLATES
    files = {  # made-up files around the wording of real licences
        "mit/LICENSE": "Copyright (c) 2020 Some One\n\n" + wording["MIT"][-1],
        "two/LICENSE": "Copyright (c) 2020 Some One\n\n" + wording["BSD-2-Clause"][-1],
        "three/LICENSE": wording["BSD-3-Clause"][-1],
        "isc/COPYING": "Copyright 2020 Some One\n" + wording["ISC"][-1],
        "gpl/LICENSE.txt": "      GNU GENERAL PUBLIC LICENSE\n        Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.",
        "notice.py": "# GNU General Public License, version 2\n",
        "agpl.py": comment(wording["AGPL-3.0"][-1]),
        "two.py": comment(wording["BSD-2-Clause"][-1]),
        "long.txt": "word " * 100_000 + "\nReleased under the MIT License.\n" + "#\n" * 50_000,
    }
    rows = [(path, text, 1) for path, text in files.items()] + [(f"{d}/src/x.py", None, 2) for d in ("mit", "two", "three", "isc", "gpl")]
    table = spark.createDataFrame([*rows, rows[0], (None, wording["ISC"][0], 3)], "path string, text string, licence int")
    found = licences.scan_licences(table).collect()
    assert len(found) == len(rows) + 2
    assert {r.path: r.licence for r in found} == {
        "mit/LICENSE": "MIT", "two/LICENSE": "BSD-2-Clause", "three/LICENSE": "BSD-3-Clause", "isc/COPYING": "ISC", "gpl/LICENSE.txt": "GPL-2.0",
        "notice.py": "GPL-2.0", "agpl.py": "AGPL-3.0", "two.py": "BSD-2-Clause", "long.txt": "MIT", "mit/src/x.py": "MIT", "two/src/x.py": "BSD-2-Clause",
        "three/src/x.py": "BSD-3-Clause", "isc/src/x.py": "ISC", "gpl/src/x.py": "GPL-2.0", None: None}
    assert licences.scan_licences(table.where("false")).count() == 0


def test_licence_scan_writes_little_more_than_the_texts(spark, scratch_dir):
    # Made-up licence files of many different words each.
    rows = [(f"{i}/LICENSE", "Released under the MIT License. " + " ".join(f"word{(i * 37 + j) % 5000}" for j in range(400))) for i in range(200)]
    files = spark.createDataFrame(rows, "path string, text string")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch_dir)
    try:
        assert licences.scan_licences(files).count() == len(rows)
    finally:
        spark.sparkContext.setCheckpointDir(before)
    written = sum(path.stat().st_size for path in Path(scratch_dir).rglob("*") if path.is_file())
    assert written < 2 * sum(len(text) for _, text in rows)


def test_toxic_pairs_of_ordinary_words_are_found(spark):
    # Made-up texts: both classes hold the same words, toxic ones hold two of them side by side.
    rows = []
    for i in range(600):
        words = [WORDS[(i * 7 + k * k) % 60] for k in range(20)]
        words[5:5] = ["you", "people"] if i % 3 == 0 else ["you"]
        words[12:12] = [] if i % 3 == 0 else ["people"]
        rows.append((i, " ".join(words * 2), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = toxicity.score_toxicity(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out")
    assert found.where("predicted = toxic").count() >= 0.9 * found.count()
    assert toxicity.score_toxicity(table.drop("toxic").where("false"), table.drop("text")).count() == 0


def test_masking_matches_plain_patterns(spark):
    # Made-up addresses, in texts with few and with very many of them.
    texts = [" ".join(f"é{i} user{i}@mail.org 10.0.0.{i % 300}" for i in range(n)) for n in (0, 1, 2, 3, 5, 17, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows, model=personal_data.SpanModel()).collect()}
    for i, text in enumerate(texts):
        plain = re.sub(r"[a-z0-9]+@mail\.org", "<email>", text)
        assert found[i] == re.sub(r"10\.0\.0\.(\d+)", lambda m: "<ip>" if int(m[1]) < 256 else m[0], plain)


def test_span_model_learns_from_all_documents(spark, monkeypatch):
    seen = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, table):
            seen.append(table.agg(F.sum("weight")).first()[0])
            return super().fit(table)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    # Phone and order numbers made up for the test.
    docs = spark.range(9000).select(F.when(F.col("id") % 2 == 0, F.format_string("phone +49 30 %07d", "id")).otherwise(
        F.format_string("order 12-%07d", "id")).alias("text"))
    assert personal_data.fit_span_model(docs).trees is not None
    # Two fits score the half that they have not seen, for the threshold; the trees of the model have seen every document.
    half = docs.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)) == 0).count()
    assert seen == [half, 9000 - half, 9000]
