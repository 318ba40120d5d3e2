"""Resampling against a plain count of all features."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from tillwise.llm.target_sampling import bucket_counts, resample


def features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def made_up(seed: int, n: int, words: list[str]) -> list[str]:
    draw = random.Random(seed)
    lines = [" ".join(draw.choices(words, k=draw.randint(0, 12))) for _ in range(30)]
    return [draw.choice(["\n", "\r\n", "\n\n \n"]).join(draw.choices(lines, k=draw.randint(1, 8))) for _ in range(n)]


def test_draw_equals_a_plain_one(spark):
    texts = [*made_up(1, 120, ["Sea", "ship", "sail", "Öl", "wind-blown", "7"]), *made_up(2, 80, ["code", "loop", "sail", "x_y"]), None, "", "\n \n", "ship " * 30_000]
    target = made_up(3, 20, ["sea", "ship", "Öl"])
    docs = spark.createDataFrame([(i % 203, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    s, t = (Counter(f for text in side for f in features(text)[1]) for side in (texts, target))
    assert {b: n for b, n in enumerate(bucket_counts(docs)) if n} == s
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for i, text in enumerate(texts):
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{i % 203}".encode()).hexdigest()[:8], 16)
        rows.append((i % 203, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = {r: place for place, r in enumerate(able[: len(able) // 4], 1)}
    assert Counter(map(tuple, resample(docs, wanted).collect())) == Counter((*r, drawn.get(r)) for r in rows)
    # Texts that resemble the target are drawn more often.
    mean = lambda rows: sum(r[3] for r in rows) / len(rows)
    assert mean(drawn) > mean(able) + 200


def test_tables_without_rows_or_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
    docs = spark.createDataFrame([(None, "word " * 25), (None, None), (4, "word " * 25)], "doc_id long, text string")
    assert [r.rank for r in resample(docs, none, percent=100).orderBy("rank").collect()] == [None, 1, 2]
