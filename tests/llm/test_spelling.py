"""Spelling groups against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tillwise.llm.spelling import count_words, group_spellings, letter_runs, near_entries


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if edits(w, x) == 1] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_groups_equal_a_search_over_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))): 5 ** draw.randint(1, 5) for _ in range(400)}
    chain = {"elephant": 3000, "elephxnt": 500, "elepyxnt": 90, "elepyxn": 9, "aaaaaa": 7, "aaaaaaa": 40}
    words |= chain
    found = group_spellings(spark.createDataFrame(list(words.items()), "word string, n long"))
    rows = {tuple(r) for r in found.collect()}
    assert rows == expected(words)
    assert {r[2] for r in rows if r[0] in ("elepyxn", "elepyxnt", "elephxnt")} == {"elephant"}


def test_scan_of_a_sorted_list():
    tails = sorted(["", "a", "ab", "abc", "b", "ba", "bc", "cb", "cbc"])
    letters = np.array(tails).view(np.uint32).reshape(len(tails), -1)
    sizes = np.array([len(t) for t in tails])
    asked = np.flatnonzero(sizes == 2)
    # Entries have the asked length or one letter more.
    keep = np.flatnonzero(sizes >= 2)
    place = {old: new for new, old in enumerate(keep)}
    found = {(int(keep[i]), int(keep[q])) for i, who in near_entries(letters[keep], sizes[keep], np.array([place[a] for a in asked])) for q in who}
    assert found == {(i, int(q)) for i in keep for q in asked if edits(tails[i], tails[q]) == 1}


def test_words_of_odd_texts(spark):
    texts = [None, "", "Élève ÉLÈVE élèves×÷ straßeābcdefgh", "Letters, letters; LETTERS letters 𝒳letters", "word " * 50_000 + "x" * 300_000]
    runs = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert [w.decode() for w in letter_runs(text)] == re.findall("[a-zÀ-ÿ]+", lowered)
        runs.update(re.findall("[a-zÀ-ÿ]+", lowered))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in count_words(docs, min_count=1).collect()} == {(w, n) for w, n in runs.items() if len(w) >= 6}
    assert group_spellings(count_words(docs.limit(0))).collect() == []
