"""Small documents made up for the tests: copies, near copies, nulls, odd white space and long texts."""

from __future__ import annotations

import random

#: Extra columns under names that operators also use inside.
EXTRA = ("size string, shard string, rank string, content string, digest string, id string, n string, tokens string, score string, _id string, _digest string, _no_id string, row string, "
         "_key string, _row string, _shard string, _part string, _offset string, _n string, __key string")
SCHEMA = f"doc_id long, text string, n_chars long, {EXTRA}"


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(20, 120))) + "." for _ in range(60)]
    copies = [prose[0]] * 12 + [prose[0].replace(" ", "\n"), prose[0] + "  \t", prose[1].upper()]
    edited = [p.replace(p.split()[7], "changed", 1) for p in prose[:25]]
    odd = [None, None, "", "", " \t\n", "x", "x", "a b", "a  b   c\n\n  d \x1c e\xa0 f", "été 日本語 😀 it's 12.5!", "z" * 3000,
           "long " * 30_000, "\x00 nul"]
    return prose + copies + edited + odd


def documents(spark):
    rows = [(i, t, len(t or "")) + ("x",) * len(EXTRA.split(",")) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], rows[-4]], SCHEMA)  # two rows are delivered twice


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
