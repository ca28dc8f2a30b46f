"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including extra columns of any name. Texts are never truncated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.packing import assemble_sequences, pack_pieces
from tillbook.llm.quality_classifier import drop_low_quality, train_quality_model
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import scan_secrets, train_secret_model
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.session import build_session
from tillbook.sources.scratch import materialize_steps

# Pieces include their token IDs; a pool of this size holds at most 32 MB of IDs.
PIECES_PER_POOL = 8192


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line-level classifier on labelled documents and drop low-quality documents.

    Null and blank texts are dropped. Scores depend only on the text, so duplicate rows are
    either all kept or all dropped.
    """
    model = train_quality_model(docs, queries.training_labels(spark, sf_dir))
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the lowest ID in each cluster.

    Null and blank texts form one cluster, null IDs sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars`` for the modified rows.

    No rows are dropped, and nulls are preserved.
    """
    model = train_secret_model(generate_synthetic_findings(spark))
    scan_input_df = docs.select("text", "source", F.struct("*").alias("document"))
    document = F.col("document")
    has_secret = F.array_contains("findings.is_secret", True)
    n_chars = F.when(has_secret, F.length("text")).otherwise(document["n_chars"])
    redacted = document.withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        scan_secrets(scan_input_df, model, "source")
        .select(redacted.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and assign each a sequence and an offset.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return pack_pieces(
        queries.training_pieces(docs), queries.SEQUENCE_TOKENS, PIECES_PER_POOL
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet.

    Each stage's output is released as soon as the next stage's output is written.
    """
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_steps(queries.read_table(spark, sf_dir), steps)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
