"""Links between lines: against all pairs, and how often short lines share a bucket."""

import random

import numpy as np

from tillwise.llm.line_dedup import band_keys, drop_repeated_lines, shingles, text_links

rng = random.Random(11)


def likeness(a: str, b: str) -> float:
    x, y = ({t[i : i + 5] for i in range(max(1, len(t) - 4))} for t in (a, b))
    return len(x & y) / len(x | y)


def components(count: int, links) -> list[int]:
    root = list(range(count))
    for a, b in links:
        one, two = sorted((root[a], root[b]))
        root = [one if r == two else r for r in root]
    return root


def variants(count: int, size: int) -> list[str]:
    """Lines changed step by step, so that chains of links arise."""
    lines = ["".join(rng.choices("abcdefgh ä天", k=size))]
    while len(lines) < count:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        lines.append("".join(line))
    return lines


def test_links_connect_what_all_pairs_connect():
    lines, bucket = ["a", "a", "b", "abcde"], [0, 0, 0, 0]
    for name, size in enumerate((6, 30, 60, 200), 1):
        lines += variants(60, size)
        bucket += [name] * 60
    bucket = np.array(bucket)
    pairs = [(i, j) for i in range(len(lines)) for j in range(i) if bucket[i] == bucket[j]]
    wanted = [p for p in pairs if likeness(lines[p[0]], lines[p[1]]) >= 0.8]
    alone = np.full(len(lines), -1)
    assert components(len(lines), text_links(lines, bucket, alone)) == components(len(lines), wanted)
    side = np.arange(len(lines)) % 2
    across = [p for p in wanted if side[p[0]] != side[p[1]]]
    assert components(len(lines), text_links(lines, bucket, side)) == components(len(lines), across)


def test_short_lines_at_the_limit_share_a_bucket():
    for size in (9, 18, 45):
        met = tried = 0
        for _ in range(600):
            # Sets of letters far apart: replacing the end of a line by other text removes shingles one by one.
            line = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(size + 4))
            other = line[: len(line) - round(size / 9)] + "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(round(size / 9)))
            assert 0.79 < likeness(line, other) < 0.81
            keys = band_keys(*shingles([line, other]))
            met, tried = met + bool((keys[0] == keys[1]).any()), tried + 1
        assert met >= 0.98 * tried


def test_one_very_long_line(spark):
    long = "".join(rng.choices("abcdefghijklmnop ", k=3_000_000))
    rows = [(1, long), (2, long[:1_000_000] + "#" + long[1_000_000:]), (3, "another line\n" + long[::-1])]
    got = {r.doc_id: r.lines_dropped for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
