"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A window is a substring of ``min_length`` bytes. Its anchor (minimizer) is the shorter substring
within it that has the smallest hash. Identical windows have the same anchor at the same offset, so
the corpus suffixes can be partitioned by anchor into collections of any convenient size and indexed
independently. Consecutive windows that share an anchor form a segment, which is short enough for
column-wise BWT construction.

Every window is treated as repeated until proven unique. Only a segment that occurs once can contain
unique windows, so segments are deduplicated up front without tracking each duplicate's location.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.collection_bwt import CollectionBwt
from tillbook.llm.texts import (
    SLICE_BYTES,
    Texts,
    dense_ids,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from tillbook.llm.workers import ship_library, shuffles_released, to_utf8_bytes
from tillbook.operators.skew import salted_join
from tillbook.sources.files import Folder
from tillbook.sources.scratch import materialize, create_scratch_folder

_WINDOWS_PER_STEP = 1 << 15
_GOLDEN_RATIO = 0x9E3779B1
# A segment's location: its document, its window range, and its first window's column in the index.
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start", "windows", "column")
_SEGMENT_SCHEMA = "anchor long, digest long, doc_id long, text_hash long, start int, windows int, column int"


def _anchor_width(min_length: int) -> int:
    """Return half the window length, which makes chance matches rare but keeps segments long."""
    return (min_length + 1) // 2


def _anchor_positions(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start offset of each window's anchor, taking the leftmost on hash ties."""
    width = _anchor_width(min_length)
    hashes = data * np.uint32(_GOLDEN_RATIO)
    covered = 1
    while step := min(covered, width - covered):
        hashes = (hashes[:-step] + (hashes[step:] >> 7)) * _GOLDEN_RATIO
        covered = covered + step
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    while step := min(covered, min_length - width + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0x7FFFFFFF


def _iter_byte_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _compute_segments(texts: Texts, min_length: int) -> dict[str, np.ndarray]:
    """Group all windows into segments, assigning index columns that align their anchors."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for chunk_start in range(0, len(texts.data) - min_length + 1, _WINDOWS_PER_STEP):
        chunk = texts.data[
            chunk_start : chunk_start + _WINDOWS_PER_STEP + min_length - 1
        ]
        positions = _anchor_positions(chunk, min_length)
        changed = np.flatnonzero(
            np.diff(positions, prepend=prev_anchor - chunk_start) != 0
        )
        change_points.append(chunk_start + changed)
        anchors.append(chunk_start + positions[changed])
        prev_anchor = chunk_start + positions[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    limits = np.maximum(texts.offsets[1:] - min_length + 1, texts.offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, texts.offsets, limits]))
    text_idx = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < limits[text_idx]
    text_idx = text_idx[is_valid]
    starts = bounds[:-1][is_valid]
    windows = np.diff(bounds)[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    data = texts.data.tobytes()
    width = _anchor_width(min_length)

    def hash_slices(slice_starts: np.ndarray, slice_ends: np.ndarray) -> np.ndarray:
        slices = _iter_byte_slices(data, slice_starts, slice_ends)
        return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64).view(np.int64)

    return {
        "owner": text_idx,
        "anchor": hash_slices(anchors, anchors + width),
        "digest": hash_slices(starts, starts + windows + min_length - 1),
        "start": (starts - texts.offsets[text_idx]).astype(np.int32),
        "windows": windows.astype(np.int32),
        "column": (starts - anchors + min_length - width).astype(np.int32),
    }


def _split_into_segments(texts: DataFrame, min_length: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in Texts.of(batch["text"]).slices(SLICE_BYTES):
                segments = _compute_segments(chunk, min_length)
                for name in ("doc_id", "text_hash"):
                    segments[name] = batch[name].take(row_offset + segments["owner"])
                yield pa.record_batch(
                    {
                        name: segments[name]
                        for name in ("anchor", "digest", *_LOCATION_COLUMNS)
                    }
                )
                row_offset += len(chunk)

    return texts.select("document.*", "text").mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


def _deduplicate_and_count_segments(segments: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate segments and add ``rivals``, the distinct count per anchor (null if only one).

    Anchors whose segments are all duplicated have no unique windows and are dropped.
    """
    distinct = materialize(
        segments.groupBy("anchor", content_col)
        .agg(
            F.sum("copies").alias("copies"),
            *[F.first(name).alias(name) for name in _LOCATION_COLUMNS],
        )
        .drop("digest")
    )
    shared_anchors = (
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.min("copies").alias("fewest_copies"))
        .filter("rivals > 1")
    )
    return materialize(
        salted_join(distinct, shared_anchors, "anchor", "left")
        .filter(F.coalesce("fewest_copies", "copies") == 1)
        .withColumn("anchor", F.when(F.col("rivals").isNotNull(), F.col("anchor")))
        .drop("fewest_copies")
    )


def _group_by_document(segments: DataFrame, *columns: str) -> DataFrame:
    """Collect a ``segments`` array per ``document``. The document's length bounds its size."""
    keyed = segments.withColumn(
        "document", F.struct("doc_id", "text_hash")
    ).repartition("document")
    return keyed.groupBy("document").agg(
        F.collect_list(F.struct(*columns)).alias("segments")
    )


def _attach_segment_text(
    segments: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Add each segment's bytes with a UDF; SQL substring would copy the full text per segment."""

    @F.arrow_udf("array<binary>")
    def extract_segments(text: pa.Array, locations: pa.Array) -> pa.Array:
        batch = Texts.of(text)
        counts = locations.value_lengths().to_numpy()
        starts = (
            batch.offsets[lengths_to_run_ids(counts)]
            + locations.flatten().field("start").to_numpy()
        )
        ends = starts + locations.flatten().field("windows").to_numpy() + min_length - 1
        slices = pa.array(
            _iter_byte_slices(batch.data.tobytes(), starts, ends), pa.binary()
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), slices)

    doc_segments = _group_by_document(
        segments, "anchor", "rivals", "copies", "start", "windows", "column"
    )
    return (
        texts.join(doc_segments, "document")
        .withColumn("text", extract_segments("text", "segments"))
        .select("document.*", F.inline_outer(F.arrays_zip("segments", "text")))
        .select("doc_id", "text_hash", "text", "segments.*")
    )


def _split_into_bands(
    segments: DataFrame, min_length: int, band_width: int
) -> DataFrame:
    """Split segments into column bands, re-anchoring each on all the bytes its windows share."""
    column = F.col("column")
    band_start = F.col("band") * band_width
    end = column + F.col("windows")
    start = F.greatest(column, band_start)
    windows = F.least(end, band_start + band_width) - start
    shared_text = F.substring(
        "text", band_start + band_width - column, min_length - band_width + 1
    )
    bands = F.sequence(
        (column / band_width).cast("int"), ((end - 1) / band_width).cast("int")
    )
    return segments.withColumn("band", F.explode(bands)).withColumns(
        {
            "anchor": F.xxhash64("anchor", "band", shared_text),
            "text": F.substring("text", start - column + 1, windows + min_length - 1),
            "start": F.col("start") + start - column,
            "windows": windows,
            "column": start,
        }
    )


def _compress_anchors(
    segments: Texts, columns: np.ndarray, min_length: int
) -> tuple[Texts, int]:
    """Dictionary-encode anchors as non-byte symbols; return the segments and new window length.

    Every window contains its entire anchor, so window equality is preserved. Indexing cost is
    quadratic in string length, and this nearly halves that length.
    """
    width = _anchor_width(min_length)
    starts = segments.offsets[:-1] + min_length - width - columns
    positions = starts[:, None] + np.arange(width)
    anchors = Texts(
        segments.data[positions.ravel()], width * np.arange(len(segments) + 1)
    )
    anchor_ids = dense_ids(anchors.to_arrow())
    digits = len(f"{anchor_ids.max():x}")
    if digits >= width:
        return segments, min_length
    symbols = segments.data.astype(np.uint16)
    symbols[positions[:, :digits]] = 256 + (
        anchor_ids[:, None] >> 4 * np.arange(digits) & 15
    )
    compressed = np.delete(symbols, positions[:, digits:].ravel())
    num_saved = width - digits
    return (
        Texts(compressed, lengths_to_offsets(segments.lengths - num_saved)),
        min_length - num_saved,
    )


def _find_unique_in_collection(
    collection: pa.Table, min_length: int, scratch_dir: str
) -> pa.Table:
    """Build a BWT index of the segments and return the runs of unique windows.

    Identical windows share an index column, so they are inserted in the same step and are adjacent
    in suffix order. A window is repeated if its common prefix with a neighbour is full-length.
    """
    columns = collection["column"].to_numpy()
    counts = collection["windows"].to_numpy()
    # One flag per window, plus a sentinel that separates the segments.
    offsets = lengths_to_offsets(counts + 1)
    is_unique = np.repeat(collection["copies"].to_numpy() == 1, counts + 1)
    is_unique[offsets[1:] - 1] = False
    segments = Texts.of(collection["text"].combine_chunks())
    strings, window_length = _compress_anchors(segments, columns, min_length)
    with CollectionBwt(strings, columns, window_length, scratch_dir) as index:
        for inserted in index.build():
            repeated = inserted.strings[inserted.shared >= window_length]
            is_unique[offsets[repeated] + inserted.column - columns[repeated]] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    starts = collection["start"].to_numpy()[rows] + run_starts - offsets[rows]
    runs = collection.select(["doc_id", "text_hash"]).take(rows)
    runs = runs.append_column("start", [starts.astype(np.int32)])
    return runs.append_column("windows", [(run_ends - run_starts).astype(np.int32)])


def _find_unique_windows(
    texts: DataFrame, min_length: int, collection_size: int
) -> DataFrame:
    """Return the runs (``start``, ``windows``) of windows that occur only once in the corpus."""
    spark = texts.sparkSession
    segment_count = F.col("rivals")
    is_skewed = segment_count > max(collection_size // 4, 1)
    segments = _split_into_segments(texts, min_length).withColumn("copies", F.lit(1))
    levels = [_deduplicate_and_count_segments(segments, "digest")]
    candidates = materialize(
        _attach_segment_text(levels[0].filter(segment_count > 1), texts, min_length)
    )
    to_index = []
    # At band width 1, only identical windows share an anchor, so no further split is needed.
    for band_width in (math.isqrt(min_length - _anchor_width(min_length) + 1), 1):
        if candidates.filter(is_skewed).isEmpty():
            break
        to_index.append(candidates.filter(~is_skewed))
        levels.append(
            _deduplicate_and_count_segments(
                _split_into_bands(candidates.filter(is_skewed), min_length, band_width),
                "text",
            )
        )
        candidates = levels[-1].filter(segment_count > 1)
    index_input = reduce(DataFrame.unionByName, to_index, candidates)
    num_collections = max(math.ceil(index_input.count() / collection_size), 1)
    scratch_dir = Folder(spark, create_scratch_folder(spark, "suffixes")).uri

    def index_collection(collection: pa.Table) -> pa.Table:
        return _find_unique_in_collection(collection, min_length, scratch_dir)

    unique_runs = materialize(
        index_input.withColumn("collection", F.pmod("anchor", F.lit(num_collections)))
        .groupBy("collection")
        .applyInArrow(
            index_collection, "doc_id long, text_hash long, start int, windows int"
        )
    )
    singletons = [
        level.filter(segment_count.isNull()).select(*unique_runs.columns)
        for level in levels
    ]
    return reduce(DataFrame.union, singletons, unique_runs)


def _remove_repeated_spans(
    texts: Texts, unique_runs: pa.ListArray, min_length: int
) -> pa.Array:
    """Return the ``spans`` covered by each text's repeated windows and the remaining bytes."""
    runs = unique_runs.flatten()
    run_text_idx = lengths_to_run_ids(
        unique_runs.value_lengths().fill_null(0).to_numpy()
    )
    run_starts = texts.offsets[run_text_idx] + runs.field("start").to_numpy()
    # No window starts in a text's tail. Gaps between the tails and the unique runs are repeats.
    limits = np.maximum(texts.offsets[1:] - min_length + 1, texts.offsets[:-1])
    ends = np.concatenate(
        [[0], run_starts + runs.field("windows").to_numpy(), texts.offsets[1:]]
    )
    gap_starts = np.sort(ends)[:-1]
    gap_ends = np.sort(np.concatenate([run_starts, limits]))
    is_gap = gap_starts < gap_ends
    starts = gap_starts[is_gap]
    stops = gap_ends[is_gap] + min_length - 1
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]

    edges = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), texts.offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    retained = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(stops - starts)[bounds],
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[text_idx], stops - starts], ["start", "length"]
    )
    return pa.StructArray.from_arrays(
        [
            texts.lengths,
            pa.ListArray.from_arrays(bounds, spans),
            retained.to_arrow().cast(pa.binary()),
        ],
        ["n_bytes", "spans", "kept"],
    )


def remove_repeats(
    documents: DataFrame, min_length: int = 200, collection_size: int = 8192
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``
    and ``length`` in UTF-8 bytes) and the ``kept`` bytes, which may end mid-character. All
    occurrences are removed, including overlapping ones within a text, and matches never cross
    document boundaries. Nothing is removed from null, empty or short texts. Duplicate rows count
    as repeats, and ids may be null or non-unique.

    A segment whose anchor appears in no other segment is unique and needs no indexing. The rest are
    indexed in collections of about ``collection_size``, using files in the shared scratch folder.
    A skewed anchor with too many distinct segments, such as at the boundary of a very common
    passage, is split using longer anchors.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    ship_library(documents.sparkSession)
    document_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_utf8_bytes()).alias("text_hash"),
    )
    texts = documents.select(
        document_key.alias("document"), to_utf8_bytes().alias("text")
    )
    with shuffles_released(documents.sparkSession):
        unique_runs = _find_unique_windows(texts, min_length, collection_size)

    @F.arrow_udf(
        "n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
    )
    def remove_spans(text: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_repeated_spans(Texts.of(text), runs, min_length)

    return (
        texts.join(
            _group_by_document(unique_runs, "start", "windows"), "document", "left"
        )
        .select("document.doc_id", remove_spans("text", "segments").alias("result"))
        .select("doc_id", "result.*")
    )
