"""Test token ids, cached counts and sequence packing against the tokenizer libraries run on full texts."""

import functools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuecast.llm import token_counts, tokenizing
from queuecast.llm.packing import (
    assemble_sequences,
    pack_documents,
    packing_manifest,
    place_pieces,
    plan_runs,
    shortest_pack_first,
)
from queuecast.llm.token_counts import CountCache, count_tokens
from queuecast.llm.tokenizing import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)

TOKENIZER_FILES = BYTE_LEVEL, WORD_LEVEL, PIECES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "́",
    "'",
    "'s",
    "s",
]
FRAGMENTS += [
    "a",
    "The",
    "é",
    "Σ",
    "İ",
    "12",
    ".",
    "日本",
    "🙂",
    "<",
    "<|endoftext|>",
    "<|startoftext|>",
    "\x00",
]


@functools.cache
def library_encoder(name):
    content = TokenizerFile.load(name).content
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@functools.cache
def kernel(name):
    return TokenizerFile.load(name).encoder()


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_library_for_any_text(name, texts):
    encoded = kernel(name)(pa.array(["skipped", *texts], pa.large_string())[1:])
    assert list(map(unpacked, encoded.to_pylist())) == list(
        map(library_encoder(name), texts)
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_latin_character_encoding_matches_library(name):
    text = "".join(
        f" {chr(code)} a{chr(code)}Z, b.{chr(code)}" for code in range(0x250)
    )
    assert unpacked(
        kernel(name)(pa.array([text], pa.large_string()))[0].as_py()
    ) == library_encoder(name)(text)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    encoder = TokenizerFile.load(BYTE_LEVEL).encoder()
    text = generate_text(1, 2000)
    assert unpacked(
        encoder(pa.array([text], pa.large_string()))[0].as_py()
    ) == library_encoder(BYTE_LEVEL)(text)
    assert 0 < len(encoder) <= 40


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_library(spark, tmp_path, name):
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS),
        TokenizerFile.load(name),
        str(tmp_path),
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert collect_sorted_rows(counts_df) == sort_rows(
        (i, len(text.encode()), len(library_encoder(name)(text))) for i, text in texts
    )


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, tmp_path):
    tokenizer = TokenizerFile.load(WORD_LEVEL)
    cache_dir = str(tmp_path)
    cache = CountCache(spark, cache_dir, tokenizer)
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer, cache_dir).count() == 0
    )
    count_tokens(
        create_documents_df(
            spark, [(1, "one two"), (2, " one\n\ttwo "), (3, "one two")]
        ),
        tokenizer,
        cache_dir,
    )
    assert cache.read().count() == 1
    # Store a deliberately wrong count to verify that cache hits are not re-encoded.
    cache.append(cache.read().withColumn("n_tokens", F.lit(-1).cast("long")))
    rerun_df = count_tokens(
        create_documents_df(spark, [(1, "one two"), (4, "three")]), tokenizer, cache_dir
    )
    assert (
        collect_sorted_rows(rerun_df) == [(1, 7, -1), (4, 5, 1)]
        and cache.read().count() == 3
    )
    assert (
        CountCache(spark, cache_dir, TokenizerFile.load(BYTE_LEVEL)).read().count() == 0
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_counts_cache_hits_duplicates_and_misses_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", broadcast_rows)
    tokenizer = TokenizerFile.load(BYTE_LEVEL)
    cache_dir = str(tmp_path)
    count_tokens(
        create_documents_df(spark, [(i, generate_text(i, 5)) for i in range(20)]),
        tokenizer,
        cache_dir,
    )
    rows = [
        (i, generate_text(seed, 5))
        for i, seed in enumerate([0, 0, 1, 20, 20, 20, 21, 22, 23, 24])
    ]
    expected = [
        (i, len(text.encode()), len(library_encoder(BYTE_LEVEL)(text)))
        for i, text in rows
    ]
    assert (
        collect_sorted_rows(
            count_tokens(create_documents_df(spark, rows), tokenizer, cache_dir)
        )
        == expected
    )
    assert CountCache(spark, cache_dir, tokenizer).read().count() == 25


@given(st.lists(st.integers(1, 32), max_size=80))
def test_shortest_pack_first_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(Counter(lengths), 32)
    assert sorted(sum(p.lengths) for p in patterns for _ in range(p.n_packs)) == sorted(
        pack_sizes
    )
    assert sorted(
        length for p in patterns for length in p.lengths * p.n_packs
    ) == sorted(lengths)
    assert len(patterns) <= 2 * len(set(lengths))


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(i % 150, rng.randint(0, 90) if i < 150 else 9))
        for i in range(300)
    ] + EDGE_CASE_ROWS
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        TokenizerFile.load(WORD_LEVEL),
        end_id=1,
        capacity=128,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=128).collect()
    }

    tokenized_docs = [
        (doc_id, library_encoder(WORD_LEVEL)(text or "") + [1]) for doc_id, text in rows
    ]
    expected = [
        (i, start, len(ids), ids[start : start + 128])
        for i, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    ]
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            unpacked(sequences[p.sequence_id].ids)[p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequences))) and sum(
        sequence_lengths.values()
    ) > 0.98 * 128 * len(sequences)
    for sequence_id, n_tokens in sequence_lengths.items():
        padding = [] if n_tokens.bit_count() == 1 else [7] * (128 - n_tokens)
        assert (
            n_tokens <= 128
            and unpacked(sequences[sequence_id].ids)[n_tokens:] == padding
        )


def test_placement_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 300, id % 700 + 1) AS length"
    )
    assert collect_sorted_rows(
        place_pieces(pieces_df.coalesce(1))
    ) == collect_sorted_rows(place_pieces(pieces_df.repartition(7)))
    with pytest.raises(ValueError, match="from 1 to 100"):
        place_pieces(pieces_df, capacity=100)


@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 12), max_size=8),
    st.sampled_from([0, 0.1, 1]),
)
def test_plan_assigns_each_token_one_slot_and_bounds_padding(histogram, max_padding):
    runs = plan_runs(histogram, 32, max_padding)
    run_positions = [
        (run, position) for run in runs for position in range(run.low, run.high)
    ]
    tokens = sorted(
        (run.length, position - run.shift) for run, position in run_positions
    )
    assert tokens == sorted(
        (length, token)
        for length, n in histogram.items()
        for token in range(length * n)
    )
    slots = sorted(
        (
            run.first_sequence + position // run.width,
            run.first_offset + position % run.width,
        )
        for run, position in run_positions
    )
    sequence_lengths = Counter(sequence for sequence, _ in slots)
    assert slots == [
        (sequence, offset)
        for sequence in range(len(sequence_lengths))
        for offset in range(sequence_lengths[sequence])
    ]
    assert all(n_tokens <= 32 for n_tokens in sequence_lengths.values())
    assert 32 * len(sequence_lengths) - len(slots) < 32 + max_padding * 32 * len(
        sequence_lengths
    )
    if max_padding == 1:
        assert all(
            run.width % run.length == run.shift % run.length == 0 for run in runs
        )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    runs = plan_runs({length: 10**9 + length for length in range(1025, 2049)}, 2048)
    assert len(runs) <= 2 * 2048


def test_pieces_just_over_half_capacity_are_split_to_reduce_padding(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 1100, 1025) AS length"
    )
    n_sequences = F.count_distinct("sequence_id")
    assert place_pieces(pieces_df, max_padding=1).agg(
        F.count("*"), n_sequences
    ).first() == (3000, 3000)
    assert place_pieces(pieces_df).agg(F.sum("length"), n_sequences).first() == (
        3_150_000,
        1554,
    )
    assert place_pieces(pieces_df, max_padding=0).agg(
        F.sum("length"), n_sequences
    ).first() == (3_150_000, 1539)


def test_split_documents_round_trip_and_match_manifest_checksums(spark):
    rows = [
        (i, " ".join(str(digit % 10) for digit in range(i, i + 66 + i % 9)))
        for i in range(60)
    ]
    rows += [(None, rows[0][1]), (70, rows[0][1])] * 20 + EDGE_CASE_ROWS
    docs_df = create_documents_df(spark, rows)
    tokenizer = TokenizerFile.load(WORD_LEVEL)
    packed_df = pack_documents(docs_df, tokenizer, end_id=1, capacity=128)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df, 7, capacity=128).collect()
    }

    tokenized_docs = [
        (doc_id, library_encoder(WORD_LEVEL)(text or "") + [1]) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert expected == Counter(
        (p.doc_id, p.doc_tokens, p.start + i, sequences[p.sequence_id][p.offset + i])
        for p in pieces
        for i in range(p.length)
    )
    assert {None, 70} <= {p.doc_id for p in pieces if p.start % 128}
    assert expected.total() > 0.99 * 128 * (len(sequences) - 1)
    expected_manifest = sort_rows(
        (*p[:3], zlib.crc32(p.ids), p.doc_tokens, p.sequence_id, p.offset)
        for p in pieces
    )
    assert (
        collect_sorted_rows(
            packing_manifest(docs_df, tokenizer, end_id=1, capacity=128)
        )
        == expected_manifest
    )
    assert (
        packing_manifest(create_documents_df(spark, []), tokenizer, end_id=1).count()
        == 0
    )
