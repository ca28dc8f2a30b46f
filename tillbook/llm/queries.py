"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import host_rules, packing, sharding, simhash
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.quality_classifier import score_documents, train_quality_model
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import scan_secrets, train_secret_model
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizing import tokenizer_path
from tillbook.llm.workers import to_utf8_bytes
from tillbook.sources.inputs import input_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_REPEAT_BYTES = 200
MIN_QUALITY = 0.7


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are for evaluation only."""
    bucket = F.crc32(F.col("doc_id").cast("string")) % 4
    return bucket.eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored candidate secrets and redacted text."""
    documents = read_table(spark, data_dir).select("doc_id", "text", "source")
    model = train_secret_model(generate_synthetic_findings(spark))
    return scan_secrets(documents, model, path="source").select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(F.array_remove("findings.is_secret", False)).alias("n_secrets"),
        "findings",
        "text",
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence and checksum their token ids."""
    tokenizer = tokenizer_path(TRAINING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        documents, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    pieces = training_pieces(read_table(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    return host_rules.apply_host_rules(read_table(spark, data_dir), origin="source")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    sized_documents = sharding.add_size_and_group(read_table(spark, data_dir))
    manifest = sized_documents.select(
        "doc_id", "size", "group", F.crc32(to_utf8_bytes()).alias("text_crc32")
    )
    return sharding.assign_shards(manifest, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context length."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    return count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER), limit=2048).drop(
        "text"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate component."""
    documents = read_table(spark, data_dir)
    components = simhash.near_duplicate_components(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document stats and a hash of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return remove_repeats(read_table(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(documents, training_labels(spark, data_dir))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items with their distances."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")
