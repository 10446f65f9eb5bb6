"""Token counts, packing and sharding against the tokenizer library and exact round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabflow.llm import text_units
from cabflow.llm.tables import tokenizer_file
from cabflow.llm.token_counts import TokenCounter, count_tokens, read_merges
from cabflow.llm.uniform_shards import communication_matrix, shuffle_into_shards
from cabflow.llm.window_packing import pack_documents, plan_windows
from tests.llm.builders import documents, odd_rows, prose


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_token_counts_equal_the_library(spark, library):
    rows = odd_rows()
    found = count_tokens(documents(spark, rows)).collect()
    expected = Counter((i, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 512)
                       for i, t in rows)
    assert Counter(map(tuple, found)) == expected


def test_special_strings_and_blanks_are_counted_as_by_the_library(library):
    counter = TokenCounter(read_merges(tokenizer_file("byte_bpe_50k.json")))
    chosen = np.random.default_rng(4)
    parts = ["a", " ", "  ", "\n", "\t", "é", "中", "'s", "7", "<|endoftext|>", "<|", "the", " ", "!!"]
    for _ in range(3000):
        text = "".join(chosen.choice(parts, chosen.integers(0, 9)))
        assert counter.count(text) == len(library.encode(text).ids), repr(text)


def test_part_cache_starts_anew_at_its_limit_and_keeps_no_long_parts():
    cache = text_units.PartCache(len, 2)
    assert list(cache.of(["a", "bb", "ccc", "d" * 100])) == [1, 2, 3, 100]
    assert len(cache) == 1


def test_packing_keeps_every_id_once_and_in_place(spark, library):
    rows = odd_rows() + [(i, prose(i, 20 + 7 * i % 300)) for i in range(20, 120)]
    pieces = pack_documents(documents(spark, rows)).collect()
    ids = defaultdict(list)
    for i, text in rows:
        ids[i].append(library.encode(text or "", add_special_tokens=False).ids + [0])
    expected = Counter()
    for i, copies in ids.items():
        for own in copies:
            for start in range(0, len(own), 1024):
                piece = np.array(own[start: start + 1024], "<u4")
                expected[i, start, len(piece), zlib.crc32(piece.tobytes()), len(own)] += 1
    assert Counter(tuple(p)[:5] for p in pieces) == expected
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    tokens = sum(p.length for p in pieces)
    assert len(sequences) <= -(-tokens // 1024) * 1.05 + 1


def test_windows_are_filled_exactly_where_lengths_allow_it():
    plan = plan_windows({1000: 5, 24: 3, 12: 4, 1024: 2}, 1024)
    assert plan["first_sequence"].max() == 4  # the last choice is used three times, so seven in all
    assert plan_windows({}, 1024).empty


def test_shards_hold_every_row_once_with_gapless_slots(spark):
    rows = odd_rows() + [(i, f"text {i}") for i in range(100, 1100)]
    found = shuffle_into_shards(documents(spark, rows), n_shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_large_shards_are_permuted_in_slices(spark, monkeypatch):
    monkeypatch.setattr("cabflow.llm.uniform_shards.ROWS_PER_SLICE", 30)
    found = shuffle_into_shards(documents(spark, [(i, "t") for i in range(600)]), n_shards=4).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, n) for s in range(4) for n in range(150)]


def test_communication_counts_are_exact_also_beyond_a_billion_rows():
    for rows in ([5, 0, 11, 4], [900_000_000, 700_000_000, 3]):
        sent = np.array(list(communication_matrix(rows, 6, seed=1)))
        assert sent.sum(axis=1).tolist() == rows and (sent >= 0).all()
        assert np.ptp(sent.sum(axis=0)) <= 1


@pytest.mark.parametrize("job", [count_tokens, pack_documents, shuffle_into_shards])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, [])).collect() == []
