"""End-to-end pipeline tests on a synthetic corpus. The email address is fictitious."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barmill.llm.packing import VOCABULARY
from barmill.llm.tokens import read_vocabulary
from barmill.sources.tables import read_table
from barmill.workspace import materialize
from tests.builders import make_arrow_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_text,
    uppercase_and_punctuate,
    add_conflicting_columns,
    words,
)

CLEAN, JUNK = range(60), range(60, 84)


def write_corpus(output_dir, texts, labels):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, "aa", sources[doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(1)
    texts = [generate_text(rng, 150) for _ in CLEAN] + [
        uppercase_and_punctuate(generate_text(rng, 150)) for _ in JUNK
    ]
    texts[3] += " mail kim@example.org"
    texts[6] = generate_text(rng, 1500)
    texts += [texts[1], apply_random_edits(rng, texts[2], 1), None, ""]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, JUNK.stop, 2)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = input_df = add_conflicting_columns(read_table(spark, corpus, "documents"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus))
        stage_outputs.append(collect_sorted_rows(docs))
    filtered, deduplicated, masked, mixed, packed = stage_outputs

    assert [row[0] for row in filtered] == [*CLEAN, JUNK.stop, JUNK.stop + 1]
    assert deduplicated == filtered[:-2]
    assert [row[0] for row in masked if row not in deduplicated] == [3]
    assert masked[3][1].endswith("mail [EMAIL]") and masked[3][4] == len(masked[3][1])
    assert set(mixed) <= set(masked)
    words_before, words_after = (
        sum(len(words(row[1])) for row in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    tokenizer = Tokenizer.from_str(read_vocabulary(VOCABULARY))
    expected_ids = [
        token_id for row in mixed for token_id in (*tokenizer.encode(row[1]).ids, 1)
    ]
    assert sorted(np.frombuffer(b"".join(row[-1] for row in packed), "<u4")) == sorted(
        expected_ids
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus)) == packed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
