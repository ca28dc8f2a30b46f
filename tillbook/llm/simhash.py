"""Near-duplicate document detection using SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.pigeonhole import BITS, hamming_links, linked_components
from tillbook.llm.texts import Texts
from tillbook.llm.workers import map_text_batches, to_utf8_bytes
from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize

SEED = 42
# Per-bit votes are summed as uint16, so cap the batch size to avoid overflow.
_VOTES_PER_STEP = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Repeated shingles count each time. ASCII letters are lowercased and words are split on ASCII
    whitespace. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_STEP].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    def fingerprint_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_text_batches(spark, fingerprint_batch, "long").alias("fingerprint")


def _find_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum ``member``, as ``leader``."""
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("leader"))
    )
    edges = hamming_links(distinct.select("fingerprint"), max_distance)
    linked = materialize(distinct.join(linked_components(edges), "fingerprint"))
    min_members = linked.groupBy("component").agg(F.min("leader").alias("first"))
    representatives = salted_join(linked.drop("leader"), min_members, "component")
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "leader").alias("leader")
    )


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each document.

    Documents are linked when their fingerprints are within Hamming distance ``max_distance``; the
    search is exact. ``component_id`` is the minimum id in the connected component. Null and blank
    texts have fingerprint zero and are linked as usual. Rows with a null id are linked too, but do
    not supply the component id. Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprint_col = _fingerprint_column(documents.sparkSession, shingle_words)
    members = materialize(
        documents.select(F.col("doc_id").alias("member"), fingerprint_col)
    )
    return salted_join(
        members, _find_representatives(members, max_distance), "fingerprint"
    ).selectExpr("member AS doc_id", "fingerprint", "leader AS component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``near_duplicate_components``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, and exact duplicates are reduced to a single row.
    """
    member_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(to_utf8_bytes()).alias("digest"),
    ).alias("member")
    fingerprint_col = _fingerprint_column(documents.sparkSession, shingle_words)
    members = materialize(documents.select(member_key, fingerprint_col))
    representatives = materialize(
        _find_representatives(members, max_distance)
        .selectExpr("leader AS member")
        .distinct()
    )
    # Match the materialized key type so the join needs no cast and reuses the window's shuffle.
    member_key = member_key.cast(representatives.schema["member"].dataType).alias(
        "member"
    )
    row_number = F.row_number().over(Window.partitionBy("member").orderBy(F.lit(0)))
    return (
        documents.select(member_key, F.struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "member", "left_semi")
        .select("row.*")
    )
