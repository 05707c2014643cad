import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    sequence_packing_query,
)
from barmill.llm.tokens import Encoder, read_vocabulary
from barmill.sources.tables import read_table
from barmill.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aBéÉßÿµ×İΣ1 \n\t.,!'=< \x1c\u0338\u0301",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    vocabulary_json = read_vocabulary(request.param)
    return Encoder(vocabulary_json), Tokenizer.from_str(vocabulary_json)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode([pa.array(texts), pa.array(texts[:1])])
    results = [
        text_ids.tolist()
        for ids, offsets in encoded
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert results == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts + texts[:1]
    ]


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_each_chunk_is_assigned_to_best_fit_bin(case):
    capacity, lengths = case
    free_space = []
    for length, bin_index, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == min(candidates, default=capacity)
            == capacity - offset
        )
        free_space[bin_index] -= length


def test_packed_sequences_preserve_all_token_ids(spark, vocabulary, ids_of):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(60), "cc") for _ in range(200)]
        + ["a " * 63]
    )
    docs = add_conflicting_columns(documents(spark, texts))
    duplicates = (
        docs.filter("doc_id = 3")
        .selectExpr("*", "explode(sequence(1, 100)) AS n")
        .drop("n")
    )
    chunks = materialize(
        pack_documents(docs.union(duplicates), vocabulary, 64, shard_pieces=150)
    )
    sequences = {
        row[0]: row for row in collect_sorted_rows(assemble_sequences(chunks, pad_id=7))
    }

    chunk_counts = Counter()
    for (
        doc_id,
        start,
        length,
        doc_tokens,
        _,
        sequence_id,
        offset,
        _,
    ) in collect_sorted_rows(chunks):
        ids = np.frombuffer(sequences[sequence_id][-1], "<u4")[offset : offset + length]
        chunk_counts[doc_id, start, doc_tokens, tuple(ids)] += 1
    assert chunk_counts == {
        (doc_id, start, len(ids), tuple(ids[start : start + 64])): (
            101 if doc_id == 3 else 1
        )
        for doc_id, ids in enumerate(map(ids_of, texts))
        for start in range(0, len(ids), 64)
    }
    for _, n_tokens, _, _, token_bytes in sequences.values():
        padding = 0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        assert np.frombuffer(token_bytes, "<u4")[n_tokens:].tolist() == [7] * padding


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary):
    docs = documents(spark, ["a b c", "d e"] * 300)
    baseline_df, coalesced_df = (
        pack_documents(df, vocabulary, 16) for df in (docs, docs.coalesce(1))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(coalesced_df)
    assert pack_documents(docs.limit(0), vocabulary).isEmpty()


def test_short_texts_are_packed_efficiently(spark, vocabulary, ids_of):
    texts = [" ".join("a" * n) for n in range(5, 14)]
    docs = documents(spark, texts).crossJoin(spark.range(5000))
    chunks = pack_documents(
        docs.selectExpr("9 * id + doc_id AS doc_id", "text"), vocabulary
    )
    n_tokens, n_sequences = chunks.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_tokens == 5000 * sum(len(ids_of(text)) for text in texts)
    assert n_tokens / (2048 * n_sequences) >= 0.99


def test_query_checksums_each_chunk_and_packs_efficiently(spark, sample_dir, ids_of):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    for row in sorted(
        collect_sorted_rows(sequence_packing_query(spark, sample_dir)),
        key=lambda row: row[6],
    ):
        doc_id, start, length, checksum, doc_tokens, sequence_id, offset, _ = row
        assert checksum == zlib.crc32(
            token_ids[doc_id][start : start + length].tobytes()
        )
        assert (doc_tokens, offset) == (
            len(token_ids[doc_id]),
            sequence_lengths[sequence_id],
        )
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths.values())
        >= 0.99 * 2048 * len(sequence_lengths)
    )
