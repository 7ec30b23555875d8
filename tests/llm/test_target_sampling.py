"""Sampling by likeness to a target against a plain version on small made-up texts, odd rows included."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from starmart.llm import target_sampling

WORDS = [f"w{i}" for i in range(60)] + ["Straße", "naïve", "日本語", "x" * 300]


def features(text, longest):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, percent, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([x for _, x in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for i, text in rows:
        words, found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    fit = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = Counter()
    drawn = [(*r[:4], n if n <= percent * len(fit) // 100 else None) for n, r in enumerate(fit, 1)]
    return Counter(drawn + [(*r[:4], None) for r in out if r[4] < 20]) + rank


@pytest.mark.parametrize("longest, head", [(1, 4), (2, 16_384), (3, 50)])
def test_draw_matches_the_plain_version(spark, monkeypatch, longest, head):
    monkeypatch.setattr(target_sampling, "HEAD_FEATURES", head)
    texts = [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(1, 15 + i)) + "\n, The-END." for i in range(40)]
    rows = [*enumerate(texts), (40, None), (41, ""), (42, "!!! ..."), (None, texts[3]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id bigint, text string, weight string, rank int").repartition(3)
    target = [" ".join(WORDS[:20]), None, "", "STRASSE naïve W1"]
    found = target_sampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)
    assert Counter(tuple(r) for r in found.collect()) == plain(rows, target, longest, 30)


def test_draw_from_or_towards_nothing(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS))], "doc_id int, text string")
    assert target_sampling.draw_like_target(docs.where("false"), docs).count() == 0
    assert target_sampling.draw_like_target(docs, docs.where("false"), percent=100).first().rank == 1
