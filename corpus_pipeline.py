"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, including extra ones, and all accept empty input. The first stage
drops null and empty texts, though later stages also handle them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barmill.llm.jaccard import drop_near_duplicates
from barmill.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_documents,
    plan_mixture,
)
from barmill.llm.packing import VOCABULARY, pack_documents, with_checksums
from barmill.llm.pii import default_span_model, mask_personal_data
from barmill.llm.quality import fit_quality_model, filter_by_quality
from barmill.llm.tokens import read_vocabulary
from barmill.sources import storage
from barmill.sources.tables import read_table
from barmill.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are rejected by the classifier."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's lowest ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    masked_df = mask_personal_data(docs, default_span_model())
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source approximates its target share."""
    sizes = compute_document_sizes(docs)
    return mix_documents(docs, plan_mixture(sizes, assign_cyclic_weights(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return token ID chunks packed into sequences."""
    return with_checksums(pack_documents(docs, read_vocabulary(VOCABULARY)))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("personal_data", mask_pii),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            storage.join(scratch_dir, f"{name}.parquet")
        )
        docs = read_table(spark, scratch_dir, name)
    return docs
