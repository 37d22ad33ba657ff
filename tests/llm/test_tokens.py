"""Token ids against the public tokenizer libraries, and packing against the ids."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from armada.llm import bpe, packing
from tests.llm.rows import documents, empty, texts


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library_for_any_mix_of_characters(ranks, library):
    draw = random.Random(3)
    mixed = ["".join(draw.choices(" \n\tab'1é漢. \xa0\x1f", k=draw.randint(0, 60))) for _ in range(3000)]
    long = ["".join(draw.choices("etaoinshr", k=draw.randint(250, 900))) for _ in range(40)] + ["ab" * 3000, "a" * 9001, " " * 800]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(mixed + long, encoder.encode(mixed + long), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_new_units_are_split_together(ranks, library):
    class Counting:
        def __init__(self, pattern):
            self.pattern, self.calls = pattern, 0

        def findall(self, text):
            self.calls += 1
            return self.pattern.findall(text)

    encoder = bpe.Encoder(ranks, memory=300)
    texts = [" ".join(f"w{i}-{k}'s," for i in range(200)) for k in range(2)] + ["no-space", " led by one", "", "ends\n", "two  spaces"]
    for _ in range(3):  # it forgets between the rounds
        encoder.split = Counting(encoder.split)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == list(map(library.encode_ordinary, texts))
        assert encoder.split.calls <= len(texts) + 1
    assert encoder.encode([]) == []


def test_digests_of_every_document(spark, ranks, library):
    got = {r.doc_id: r for r in bpe.token_digests(bpe.encode_documents(documents(spark), ranks)).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode_ordinary(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert bpe.token_digests(bpe.encode_documents(empty(spark), ranks)).count() == 0


def test_pieces_are_powers_of_two_and_hold_each_id_once(spark, ranks):
    public = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    rows = packing.pack_documents(documents(spark), ranks, longest=64).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert {r.length for r in rows} <= {1 << k for k in range(7)}
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows)
    for i, text in enumerate(texts()[:-3]):
        own = sorted({(r.start, tuple(r.tokens), r.doc_tokens) for r in rows if r.doc_id == i})
        ids = [t for _, tokens, _ in own for t in tokens]
        assert ids == [*public.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert [s for s, _, _ in own] == np.cumsum([0, *(len(t) for _, t, _ in own)])[:-1].tolist()
        assert {n for _, _, n in own} == {len(ids)}
    assert packing.pack_documents(empty(spark), ranks).count() == 0
