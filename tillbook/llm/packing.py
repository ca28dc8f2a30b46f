"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillbook.llm.bin_completion import complete_bins
from tillbook.llm.texts import (
    Texts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tillbook.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    Encoder,
    TokenizerFile,
    in_this_worker,
)
from tillbook.llm.workers import map_text_batches, ship_library
from tillbook.operators.skew import find_hot_keys
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

ID_BYTES = 4
# Enough steps to prove the packing optimal for most small pools.
MIN_SEARCH_STEPS = 50_000
_IDS_PER_POOL = 1 << 32


def _split_token_ids(ids: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.Array:
    """Split each document into pieces, aligned from the end so only the first can be short."""
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    doc_indices = lengths_to_run_ids(counts)
    starts = np.maximum(
        lengths[doc_indices] + capacity * concat_ranges(-counts, counts), 0
    )
    piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
    piece_bytes = (
        Texts(ids.view(np.uint8), ID_BYTES * piece_offsets).to_arrow().cast(pa.binary())
    )
    pieces = pa.StructArray.from_arrays([starts, piece_bytes], ["start", "ids"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), pieces)


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (unsigned 32-bit, little-endian). Only a document's first piece can be shorter. A
    null or empty text yields only the EOS token; null and duplicate ids are passed through.
    """
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile.share(spark, tokenizer)

    def tokenize_batch(texts: Texts) -> pa.Array:
        ids, offsets = in_this_worker(Encoder, tokenizer_file).encode(texts)
        return _split_token_ids(
            np.insert(ids, offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
            capacity,
        )

    pieces = map_text_batches(
        spark,
        tokenize_batch,
        "array<struct<start: long, ids: binary>>",
        TOKENIZER_SLICE_BYTES,
    )
    return documents.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "cut")
    ).select(
        "doc_id",
        "piece",
        "cut.start",
        (F.length("cut.ids") / ID_BYTES).cast("long").alias("length"),
        "cut.ids",
    )


def _assign_bins(
    lengths: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and the offset within that bin for each piece in a pool."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    bins = complete_bins(lengths.tolist(), capacity, max_steps)
    sizes = np.array([size for bin_items in bins for size in bin_items])
    counts = np.array([len(bin_items) for bin_items in bins])
    bin_ids = lengths_to_run_ids(counts)
    global_offsets = lengths_to_offsets(sizes)
    offsets = global_offsets[:-1] - global_offsets[lengths_to_offsets(counts)[bin_ids]]
    slots = np.empty(len(sizes), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(sizes, kind="stable")
    return bin_ids[slots], offsets[slots]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    pool_size: int = 32_768,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    Only ``doc_id``, ``piece`` and ``length`` are read; other columns are passed through. Pieces are
    hash-partitioned into pools of about ``pool_size``, each with a representative mix of lengths,
    and a task packs each pool by bin completion. ``steps_per_piece`` bounds the search for a better
    packing than best fit; every piece is assigned regardless. Ties in length are broken by id, so a
    retried task gives the same result. Full-length pieces need no packing and get their sequence
    ids in place, without a shuffle.
    """
    ship_library(pieces.sparkSession)
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    is_full = F.col("length").eqNullSafe(capacity)
    short_pieces = materialized.filter(~is_full)
    row_count = short_pieces.count()
    # Rows that share a hot key hash identically, so salt them by position in the materialized table.
    key_hash = F.xxhash64("doc_id", "piece")
    row_id = F.monotonically_increasing_id()
    hot_keys = list(find_hot_keys(short_pieces, ["doc_id", "piece"], row_count))
    num_pools = max(math.ceil(row_count / pool_size), 1)
    pool_id = F.pmod(
        F.xxhash64(key_hash, F.when(key_hash.isin(hot_keys), row_id)), F.lit(num_pools)
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        max_steps = MIN_SEARCH_STEPS + steps_per_piece * len(table)
        bin_ids, offsets = _assign_bins(table["length"].to_numpy(), capacity, max_steps)
        sequence_ids = table["sequence_id"][0].as_py() * _IDS_PER_POOL + bin_ids
        table = table.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return table.append_column("offset", [offsets])

    output_schema = StructType(list(materialized.schema)).add("sequence_id", LongType())
    # Assign pools to tasks round-robin; hashing would give some tasks several and others none.
    packed = (
        short_pieces.withColumn("sequence_id", pool_id.cast("int"))
        .repartitionById(
            min(num_pools, shuffle_partitions(pieces.sparkSession)), "sequence_id"
        )
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, output_schema.add("offset", LongType()))
    )
    full_cols = {
        "sequence_id": num_pools * _IDS_PER_POOL + row_id,
        "offset": F.lit(0).cast("long"),
    }
    return packed.unionByName(materialized.filter(is_full).withColumns(full_cols))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    The lengths mark attention boundaries for training. A group holds at most one sequence's tokens.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
