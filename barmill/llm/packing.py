"""Pack documents into training sequences using best-fit decreasing bin packing.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than the context length are split, into full-length chunks and a remainder. Chunks are
hash-partitioned into bounded shards that are packed independently, so token ids are shuffled once.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.errors import SettingsError
from barmill.llm.arrays import lengths_to_offsets, positions_in_row, row_indices
from barmill.llm.batches import slices, sanitize_text
from barmill.llm.tokens import Encoder, read_vocabulary
from barmill.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
SHARD_PIECES = 2048

# When sizing shards, a full sequence of short texts counts as at most this many chunks.
_PIECES_PER_WINDOW = 4

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, salt long"
)


class WindowCapacityTree:
    """Segment tree that indexes bins (context windows) by remaining capacity.

    Leaf ``r`` stores ``r`` while some bin has exactly that capacity left, and each internal node
    stores the maximum of its children. A best-fit lookup descends left whenever the chunk fits.
    """

    def __init__(self, seq_len: int):
        self._leaves = 1 << seq_len.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(seq_len + 1)]

    def add(self, bin_id: int, capacity: int) -> None:
        """Register a bin with its remaining capacity."""
        self._with_room[capacity].append(bin_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as (bin id, capacity), or return None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return bin_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def pack_best_fit(lengths: list[int], seq_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign chunks to best-fit bins in input order and return each chunk's bin id and offset."""
    bins, num_bins = WindowCapacityTree(seq_len), 0
    bin_ids, offsets = [], []
    for length in lengths:
        bin_id, capacity = bins.take_tightest(length) or (num_bins, seq_len)
        num_bins = max(num_bins, bin_id + 1)
        bins.add(bin_id, capacity - length)
        bin_ids.append(bin_id)
        offsets.append(seq_len - capacity)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    seq_len: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per packed chunk.

    - ``doc_id``, ``doc_tokens``: the source document and its token count.
    - ``start``, ``length``, ``ids``: the chunk, with token ids encoded as little-endian uint32.
    - ``sequence_id``, ``offset``: its packed position. Sequence ids are unique but not consecutive.
    - ``padded_length``: ``seq_len``, or the unpadded length if that is a power of two.

    Null or empty text produces only the EOS token. Duplicate rows are each packed. Chunks of equal
    length are ordered by ``doc_id`` and ``start``. Only ``doc_id`` and ``text`` are read.
    """
    if seq_len < 1 or shard_pieces < 1:
        raise SettingsError("A window must hold a token, and a shard a piece")
    docs = docs.select(col("doc_id").cast("long"), "text")
    num_shards = _estimate_shard_count(docs, seq_len, shard_pieces)
    chunks = _tokenize_and_split(docs, vocabulary, seq_len, eos_id)

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start")),
        ]
        rows = rows.drop_columns("shard").sort_by([*order, ("ids", "ascending")])
        bin_ids, offsets = pack_best_fit(rows["length"].to_pylist(), seq_len)
        bin_lengths = np.bincount(bin_ids, rows["length"]).astype(np.int64)
        padded_lengths = np.where(bin_lengths & (bin_lengths - 1), seq_len, bin_lengths)
        return (
            rows.append_column("sequence_id", [bin_ids * num_shards + key[0].as_py()])
            .append_column("offset", [offsets])
            .append_column("padded_length", [padded_lengths[bin_ids]])
        )

    shard = pmod(xxhash64("doc_id", "start", "salt"), lit(num_shards)).cast("int")
    num_tasks = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, padded_length long"
    )
    schema = StructType([*chunks.drop("salt").schema, *placement_schema])
    sharded_df = (
        chunks.withColumn("shard", shard)
        .drop("salt")
        .repartitionById(num_tasks, "shard")
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(chunks: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with padded ``ids`` and chunk offsets."""
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', padded_length - n_tokens))"
    return (
        chunks.groupBy("sequence_id", "padded_length")
        .agg(
            expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"aggregate(pieces.ids, X'', (head, ids) -> head || ids) || {padding} AS ids",
        )
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column so readers can verify each packed chunk's token ids."""
    return chunks.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "padded_length", "ids"),
    )


def _estimate_shard_count(docs: DataFrame, seq_len: int, shard_pieces: int) -> int:
    """Estimate the shard count, assuming two bytes per token to avoid tokenizing twice.

    Shard size is bounded, but each shard may leave one bin nearly empty, so it takes more short
    texts than long ones, enough to fill many bins. The square root term parallelizes a small corpus
    while keeping that padding overhead low.
    """
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    tokens = (total_bytes or 0) / 2
    chunks = min(
        num_docs + tokens / seq_len, _PIECES_PER_WINDOW * (num_docs + tokens) / seq_len
    )
    return max(1, math.ceil(chunks / shard_pieces), math.ceil(math.sqrt(chunks) / 16))


def _tokenize_and_split(
    docs: DataFrame, vocabulary: str, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize and chunk documents. ``salt`` distinguishes duplicate doc ids within a task."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocab.value)
        doc_id_counts = Counter()
        for batch in filter(len, batches):
            parts = list(slices(batch))
            for rows, (ids, bounds) in zip(
                parts, encoder.encode([rows["text"] for rows in parts])
            ):
                salts = []
                for doc_id in rows["doc_id"].to_pylist():
                    salts.append(doc_id_counts[doc_id])
                    doc_id_counts[doc_id] += 1
                with_eos = np.insert(ids, bounds[1:], eos_id)
                doc, columns = _split_at_window_boundaries(
                    with_eos, np.diff(bounds) + 1, seq_len
                )
                doc_columns = {
                    "doc_id": rows["doc_id"].take(doc),
                    "salt": np.array(salts)[doc],
                }
                yield pa.RecordBatch.from_pydict(doc_columns | columns, schema)

    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        chunk_batches, _PIECES_SCHEMA
    )


def _split_at_window_boundaries(
    ids: np.ndarray, doc_tokens: np.ndarray, seq_len: int
) -> tuple[np.ndarray, dict]:
    """Split each document every ``seq_len`` tokens; return each chunk's doc index and columns."""
    chunk_bounds = lengths_to_offsets(-(-doc_tokens // seq_len))
    doc = row_indices(chunk_bounds)
    starts = seq_len * positions_in_row(chunk_bounds)
    lengths = np.minimum(doc_tokens[doc] - starts, seq_len)
    buffers = [(4 * lengths_to_offsets(lengths)).astype(np.int32), ids.astype("<u4")]
    id_bytes = pa.Array.from_buffers(
        pa.binary(), len(doc), [None, *map(pa.py_buffer, buffers)]
    )
    return doc, {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc],
        "ids": id_bytes,
    }


def sequence_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return chunk metadata with checksums."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(pack_documents(docs, read_vocabulary(VOCABULARY))).drop("ids")
