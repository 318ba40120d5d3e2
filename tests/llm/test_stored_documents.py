"""The functions on stored tables, compared with plain Python over the same rows.

All texts and credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest

from tillwise.llm import queries

KEYED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with documents and labels, and the texts by id."""
    rng = random.Random(5)
    words = "barn field grain harvest river stone market letter winter garden".split()
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = {}
    for i in range(160):
        text = " ".join(rng.choices(words, k=rng.randint(5, 60)))
        if i % 4 == 0:
            text += " you idiot moron"
        if i % 5 == 0:
            text += f' é API_key="{hexes(36)}" AKIA{hexes(14).upper()} Secret: {hexes(9)} passwd=short1'
        texts[i] = text
    texts |= {160: None, 161: "", 162: " \t\n", 163: texts[3].replace(" ", "  "), 164: texts[3], 165: "word<|endoftext|>word " * 900}
    folder = str(tmp_path_factory.mktemp("stored"))
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_secret_spans(spark, stored):
    folder, texts = stored
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        spans = [("assign", *m.span()) for m in KEYED.finditer(text) if len(m[2]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans.sort(key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")]
        listed = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("model")] == listed


def test_equal_documents(spark, stored):
    folder, texts = stored
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append(i)
    for row in queries.equal_documents(spark, folder).collect():
        plain = re.sub("[\x20\x09-\x0d]", "", texts[row.doc_id] or "")
        keep = min(groups[plain], key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(groups[plain]), keep == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_packed_documents(spark, stored):
    from tokenizers import Tokenizer

    folder, texts = stored
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    ends, sequences = dict.fromkeys(ids, 0), {}
    for row in sorted(queries.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == ends[row.doc_id] and row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        ends[row.doc_id] += row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert ends == {i: len(t) for i, t in ids.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_toxicity_scores(spark, stored):
    folder, texts = stored
    rows = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
    unseen = [(r.doc_id % 4 == 0, r.score) for r in rows if r.held_out and r.doc_id < 160]
    pairs = [a > b for toxic, a in unseen if toxic for clean, b in unseen if not clean]
    assert sum(pairs) / len(pairs) > 0.9
