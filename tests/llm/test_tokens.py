"""Compares encoding and token files with the tokenizers library on texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakecurate.llm import bpe, token_files

ODD = [None, "", " ", "a", "<|endoftext|> x<|startoftext|>", "é É \x1cfoo bar\x1f", "aaaa" * 500, "zz" * 3000 + "q", "it's We'LL 123 ½"]
ODD += ["İstanbul ΣΑΣ", "é ́x", "漢字かな" * 300, "🙂👍🏽a", "a b　c\x85d", "a\x1cb ", "x\n\ny  z \n", "one two\nthree"]


def texts():
    rng = random.Random(1)
    letters = "abcxyz 'sdtm1½Éσ Σ\n\t<|>éß漢🙂́\x1d"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(300)]


def test_forced_splits_encode_like_the_library(spark):
    spec = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = [(i, t, 0) for i, t in enumerate(texts())] + [(None, "last", 0), (0, None, 0)]
    out = bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids int"), spec).collect()
    want = []
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_token_files_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 3000)
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rows = list(enumerate(texts()))
    shuffled = random.Random(2).sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "doc_id long, text string").repartition(6)
    token_files.write_token_files(df, spec, f"{scratch_dir}/files")
    start, want = 0, []
    for doc, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.read_token_files(spark, f"{scratch_dir}/files").collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got) == want


def test_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_and_decode(none, bpe.tokenizer_file("word_bpe_49k.json")).count() == 0
    token_files.write_token_files(none, bpe.tokenizer_file("byte_bpe_50k.json"), f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("limit", [4, 6, 16])
def test_code_is_complete_and_no_longer_than_allowed(limit):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 0, 144])
    lengths = token_files.code_lengths(counts, limit)
    assert lengths.max() <= limit and (lengths[counts == 0] == 0).all()
    assert (2.0 ** -lengths[counts > 0]).sum() == 1
    if limit == 16:
        # Huffman's own code costs the sum of all merged weights.
        weights, cost = counts[counts > 0].tolist(), 0
        while len(weights) > 1:
            a, b, *weights = sorted(weights)
            weights.append(a + b)
            cost += a + b
        assert (lengths * counts).sum() == cost
