"""Packing documents into sequences, against the tokenizers library and small cases worked out by hand."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakecurate.llm import bpe, packing

TEXTS = [None, "", "a", "one two three", "one two three", "x\xa0\n y", "漢字 かな　 。", "zq " * 900, "<|endoftext|> b  \n"]
TEXTS += [" ".join(["word"] * n) for n in range(1, 90)]


def test_pieces_and_sequences_hold_the_ids_of_the_library(spark):
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    # The names of columns added in between are taken on purpose.
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "task long, text string, piece int").repartition(5)
    packed = packing.pack(packing.cut(docs, spec, 2, 64, id_column="task"), 64).cache()
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    got, places = {}, {}
    for r in sorted(packed.collect(), key=lambda r: (r.task, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.start == len(got.get(r.task, [])) and (r.piece == 0 or r.length == 64)
        got[r.task] = got.get(r.task, []) + ids
        places.setdefault(r.sequence_id, []).append((r.offset, ids))
    assert got == want
    for parts in places.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= 64
    tokens = sum(map(len, want.values()))
    assert len(places) <= -(-tokens // 64) + 1
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert joined == {s: [i for _, ids in sorted(parts) for i in ids] for s, parts in places.items()}


def test_empty_table_and_wrong_lengths(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut(none, bpe.tokenizer_file("byte_bpe_50k.json"), 2, 8), 8).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(9,)], "length long"), 8)


@pytest.mark.parametrize("lengths, sequences", [([6, 4, 7, 3, 5, 5], 3), ([4, 3, 2, 1] * 5, 5), ([6, 6, 6], 3), ([5, 3, 1, 1, 8, 2], 2), ([], 0)])
def test_combinations_that_fill_a_sequence_are_found(lengths, sequences):
    counts = np.bincount(np.array(lengths, dtype=int), minlength=11)
    assert packing.plan(counts).sequences == sequences


def best_fit_decreasing(lengths, capacity=100):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_every_piece_gets_a_place_of_its_own():
    counts = np.random.default_rng(3).integers(0, 40, 101)
    counts[0] = 0
    plan = packing.plan(counts)
    length = np.repeat(np.arange(101), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.places(length, rank)
    covered = np.zeros((plan.sequences, 100), dtype=int)
    for s, o, n in zip(sequence, offset, length):
        covered[s, o : o + n] += 1
    assert covered.max() == 1 and (np.diff(covered, axis=1) <= 0).all()
    assert plan.sequences <= best_fit_decreasing(length) * 1.01
