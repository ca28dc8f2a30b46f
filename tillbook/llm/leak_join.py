"""Join-based leak detection for benchmarks whose index is too large to broadcast.

The corpus is embedded once, regardless of benchmark size. Signatures that pass a bounded-size
prefilter are joined to the item signatures, and only the windows around hash collisions are
shuffled for verification.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.cgk import Screen
from tillbook.llm.leak_matching import MatchConfig, Signer, normalize, window_around
from tillbook.llm.texts import SLICE_BYTES, Texts
from tillbook.operators.skew import HotKeys, salted_join
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

# Number of bits in each bitmap page built by Spark's bitmap_construct_agg.
_PAGE_BITS = 32_768
_WINDOW_KEYS = ["text_key", "span", "tile"]


def _build_postings(items: DataFrame, signer: Signer) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["item"].to_pylist()
            keys = batch["item_key"].to_numpy()
            spans = np.array(list(map(signer.matching.span, texts)))
            for signatures, item_indices in signer.postings(texts):
                columns = [
                    signatures.view(np.int64),
                    keys[item_indices],
                    spans[item_indices],
                ]
                yield pa.record_batch(columns, ["signature", "item_key", "span"])

    repartitioned = items.repartition(
        shuffle_partitions(items.sparkSession), "item_key"
    )
    return repartitioned.mapInArrow(
        generate_postings, "signature long, item_key long, span long"
    )


def _build_prefilter(postings: DataFrame) -> Screen:
    """Build the prefilter page by page on the executors, collecting only its bitmap."""
    prefilter = Screen.blank(postings.count())
    bit_index = F.shiftrightunsigned("signature", 64 - prefilter.bits)
    pages = postings.groupBy(F.floor(bit_index / _PAGE_BITS))
    for page, bits in pages.agg(
        F.bitmap_construct_agg(bit_index % _PAGE_BITS)
    ).collect():
        prefilter.bitmap.reshape(-1, _PAGE_BITS // 8)[page] = np.frombuffer(
            bits, np.uint8
        )
    return prefilter


def _build_probes(texts: DataFrame, signer: Signer, prefilter: Screen) -> DataFrame:
    prefilter_bc = texts.sparkSession.sparkContext.broadcast(prefilter)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for chunk in Texts.of(batch["text"]).slices(SLICE_BYTES):
                normalized = list(map(normalize, chunk))
                for signatures, indices, starts in signer.probes(
                    normalized, prefilter_bc.value
                ):
                    columns = [signatures.view(np.int64), keys[indices], starts]
                    yield pa.record_batch(columns, ["signature", "text_key", "start"])
                keys = keys[len(chunk) :]

    return texts.mapInArrow(
        generate_probes, "signature long, text_key long, start long"
    )


def _extract_windows(
    texts: DataFrame, candidates: DataFrame, hot_texts: HotKeys
) -> DataFrame:
    """Extract the bytes of each candidate window. Each tile list is bounded by its text length."""

    @F.arrow_udf("array<binary>")
    def slice_windows(text: pa.Array, tiles: pa.Array) -> pa.Array:
        rows = zip(map(normalize, Texts.of(text)), tiles.to_pylist())
        windows = [
            [window_around(doc, **tile) for tile in doc_tiles]
            for doc, doc_tiles in rows
        ]
        return pa.array(windows, pa.list_(pa.binary()))

    tiles = F.collect_set(F.struct("span", "tile")).alias("tiles")
    tiles_by_text = candidates.groupBy("text_key").agg(tiles)
    return (
        salted_join(texts, tiles_by_text, "text_key", hot_keys=hot_texts)
        .withColumn("window", slice_windows("text", "tiles"))
        .select("text_key", F.inline_outer(F.arrays_zip("tiles", "window")))
        .select("text_key", "tiles.*", "window")
        .distinct()
    )


def _verify_candidates(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the minimum ``distance`` over candidate windows for each matching text and item."""

    @F.arrow_udf("int")
    def edit_distance(item: pa.Array, window: pa.Array) -> pa.Array:
        return pa.array(
            map(config.distance, Texts.of(item), Texts.of(window)), pa.int32()
        )

    distances = pairs.withColumn("distance", edit_distance("item", "window"))
    min_distance = F.min("distance").alias("distance")
    return distances.groupBy("text_key", "item_key").agg(min_distance).dropna()


def join_leaks(
    texts: DataFrame, items: DataFrame, signer: Signer, hot_texts: HotKeys
) -> DataFrame:
    """Return the ``leaks`` of each contaminated ``text_key``, as a broadcast index would.

    ``texts`` has a binary ``text`` and a ``text_key`` shared by duplicates. ``items`` has an
    ``item_id`` and the normalised ``item``. Every join is salted because texts, signatures and
    items can all be heavily skewed.
    """
    items = items.withColumn("item_key", F.xxhash64("item"))
    unique_items = items.select("item_key", "item").distinct()
    postings = materialize(_build_postings(unique_items, signer))
    probes = materialize(_build_probes(texts, signer, _build_prefilter(postings)))
    collisions = salted_join(probes, postings, "signature")
    candidates = materialize(
        collisions.selectExpr(
            "text_key", "span", "start div span AS tile", "item_key"
        ).distinct()
    )
    windows = materialize(
        salted_join(
            candidates, _extract_windows(texts, candidates, hot_texts), _WINDOW_KEYS
        )
    )
    matches = materialize(
        _verify_candidates(
            salted_join(windows, unique_items, "item_key"), signer.matching
        )
    )
    matches_with_ids = salted_join(
        matches, items.select("item_key", "item_id"), "item_key"
    )
    leaks = F.collect_list(F.struct("item_id", "distance")).alias("leaks")
    return materialize(matches_with_ids.groupBy("text_key").agg(leaks))
