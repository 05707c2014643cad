"""Detect and mask PII in a single pass over the corpus, without a shuffle.

Regex patterns detect emails, IP addresses, valid card numbers and international phone numbers. A
semi-Markov conditional random field adds what they miss, using its own entity types: other email,
phone and account formats, national ids, secrets, person names, street addresses and birth dates.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StringType

from barmill.errors import SettingsError
from barmill.llm.batches import map_texts, compute_text_column
from barmill.llm.pii_examples import generate_synthetic_examples
from barmill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from barmill.llm.pii_search import SpanSearch
from barmill.llm.pii_segments import (
    CONTEXT_TOKENS,
    MAX_TOKENS,
    enumerate_segments,
    build_lattice,
    split_pieces,
    get_token_offsets,
    build_vocabulary,
)
from barmill.llm.semi_crf import Entity, SegmentModel, fit_segment_model
from barmill.sources.tables import read_table

DEFAULT_EXAMPLES = 3000


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 3, seed: int = 0
) -> SegmentModel:
    """Train the span model on a bounded list of fully annotated texts.

    Spans are expanded to token boundaries. A span with no tokens or a shared token is rejected.
    """
    annotated = [_align_spans_to_tokens(text, spans) for text, spans in examples]
    entity_lengths = [
        end - start for _, entities in annotated for start, end, _ in entities
    ]
    max_tokens = max([MAX_TOKENS, *entity_lengths])
    vocabulary = build_vocabulary(pieces for pieces, _ in annotated)
    sequences = [
        (
            build_lattice(pieces, enumerate_segments(pieces, max_tokens), vocabulary),
            entities,
        )
        for pieces, entities in annotated
        if any(pieces)
    ]
    return fit_segment_model(sequences, epochs, seed)


def _align_spans_to_tokens(
    text: str, spans: Sequence[Span]
) -> tuple[list[str], list[Entity]]:
    pieces = split_pieces(text)
    entities = []
    prev_end = 0
    starts, ends = get_token_offsets(pieces[CONTEXT_TOKENS:-1])
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        token_start = bisect_right(ends, start)
        token_end = bisect_left(starts, end)
        if not prev_end <= token_start < token_end:
            raise SettingsError(
                f"The {kind} span from {start} to {end} has no tokens of its own"
            )
        entities.append((token_start, token_end, kind))
        prev_end = token_end
    return pieces, entities


@cache
def default_span_model() -> SegmentModel:
    """Return the default model, trained on synthetic sentences independently of the corpus."""
    return fit_span_model(generate_synthetic_examples(DEFAULT_EXAMPLES, seed=0))


def detect_spans(text: str, model: SegmentModel) -> list[Span]:
    """Return the regex spans, followed by any model spans they do not fully cover."""
    return detect_spans_batch([text], model)[0]


def detect_spans_batch(texts: Sequence[str], model: SegmentModel) -> list[list[Span]]:
    """Detect spans in a batch of texts. Faster than calling ``detect_spans`` on each."""
    return list(map(_merge_pattern_spans, texts, _get_span_search(model).spans(texts)))


@lru_cache(maxsize=1)
def _get_span_search(model: SegmentModel) -> SpanSearch:
    return SpanSearch(model)


def _merge_pattern_spans(text: str, predicted: list[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    return pattern_spans + sorted(
        span for span in predicted if 0 in covered[span.start : span.end]
    )


def find_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, by kind and start.

    Spans of different kinds may overlap. Null or empty text has no spans. Duplicate rows produce
    identical results, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {"spans": detect_spans_batch(texts.to_pylist(), model)}

    return map_texts(
        docs, detect_batch, "spans array<struct<kind: string, start: long, end: long>>"
    )


def mask_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share one placeholder. Null text and text without PII are left unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        text_list = texts.to_pylist()
        return list(map(_mask_spans, text_list, detect_spans_batch(text_list, model)))

    return docs.withColumn(
        "text", coalesce(compute_text_column(mask_batch, StringType()), "text")
    )


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, prev_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]]) if parts else None


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the regex spans."""

    def serialize(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = find_personal_data(
        read_table(spark, data_dir, "documents"), default_span_model()
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize(f'filter(spans, s -> s.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{serialize('spans')} AS spans",
    )
