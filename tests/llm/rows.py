"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, ids string, bucket int"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def texts() -> list[str | None]:
    """NULL, blank, short, long, repeated, nearly repeated and non-ASCII texts."""
    base = prose(1, 300)
    return [
        None, "", " \t\n", "one", "One  TWO", base, base, base + " end", base.upper(), prose(2, 6000), "é" * 150 + base[:300],
        "naïve ß 漢字 😀 " * 40, "a b c d e a b c d e a b c d e f", "line one is here\nline one is here\n\nother\n" + prose(3, 40),
        base[50:400] + " " + prose(4, 90) + " " + base[50:400], "x" * 500, prose(5, 30) + "\x0b\x0c\r\u00a0tail # * $ | <b>",
        "mail ann.lee@mail.example.org or +49 (0)30 1234-5678 from 10.0.0.7, card 4111 1111 1111 1111",
    ]


def documents(spark, rows: list[str | None] | None = None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(i, text, ["en", None, "fr"][i % 3], ["s1", "s2", None][i % 3], len(text or ""), "x", "y", 1) for i, text in enumerate(rows)], SCHEMA)


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """The smallest node that links reach, worked out one link at a time."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root
