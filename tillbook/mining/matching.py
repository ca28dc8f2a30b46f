"""Unsupervised record linkage of customer ids that belong to the same buyer.

Ids with similar names are compared on name similarity, their most specific shared address, and
segment. The match probability of each agreement pattern is learned from a decoy dataset, in which
every name is reassigned to a random other customer so that all agreement is due to chance. A
pattern that is far more common in the real data than in the decoy indicates a match. As the number
of customers grows, the decoy yields more chance agreements and matching becomes stricter.

A buyer who has moved shares no address with their earlier id. Patterns are therefore stratified by
name rarity: when different people are unlikely to share a name, agreement on name and segment is
sufficient.

This is the target-decoy estimate of Elias and Gygi (Nature Methods, 2007), applied to the
agreement patterns of Fellegi and Sunter, "A theory for record linkage" (JASA, 1969).
"""

import math
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.names import canonical_name, name_skeleton
from tillbook.mining.identity import with_clusters
from tillbook.operators.components import link_to_min_node
from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

# For each comparison, the columns that must agree at each level, from weakest to strongest.
COMPARISON_LEVELS = {
    "name_level": [["skeleton"], ["name"]],
    "address_level": [[], ["city"], ["postal_code"]],
    "segment_level": [[], ["segment"]],
}
COMPARISON_COLUMNS = [*COMPARISON_LEVELS, "rarity"]
# A name's rarity is the number of these thresholds that its expected collision count falls below.
NAME_FREQUENCY_THRESHOLDS = (0.3, 0.03)
# The decoy rotates names within hash buckets (rings) of about this many ids.
RING_SIZE = 10_000
# Pseudocount added to a pattern's real and decoy counts to avoid overconfidence on small samples.
PRIOR_PAIRS = 0.5


def _build_profiles(raw: DataFrame) -> DataFrame:
    """Select and normalize the distinct names, segments and addresses of each customer id."""
    return (
        raw.dropna(subset=["customer_id"])
        .select("customer_id", "customer_name", "segment", "city", "postal_code")
        .distinct()
        .select(
            "customer_id",
            canonical_name(F.col("customer_name")).alias("name"),
            canonical_name(F.col("city")).alias("city"),
            F.trim("postal_code").alias("postal_code"),
            "segment",
        )
        .replace("", None, ["name", "city", "postal_code", "segment"])
    )


def _estimate_name_rarity(
    names: DataFrame, shared: DataFrame, num_ids: int
) -> DataFrame:
    """Estimate the ``rarity`` of each shared ``skeleton`` from the frequencies of its words.

    Assuming independent words, the expected number of name collisions is ``num_ids`` times the
    product of the words' relative frequencies. Ids with the name itself are excluded from those
    frequencies, since they are the match candidates being evaluated.
    """
    word = F.explode(F.array_distinct(F.transform(F.split("name", " "), name_skeleton)))
    word_counts = materialize(
        names.select("customer_id", "skeleton", word.alias("word"))
        .distinct()
        .groupBy("skeleton", "word")
        .agg(F.count("*").alias("own"))
    )
    totals = word_counts.groupBy("word").agg(F.sum("own").alias("all"))
    frequency = (F.col("all") - F.col("own") + 0.5) / max(num_ids, 1)
    expected_collisions = num_ids * F.exp(F.sum(F.log(frequency).cast("decimal(18,9)")))
    rarity = sum(
        (expected_collisions < limit).cast("int") for limit in NAME_FREQUENCY_THRESHOLDS
    )
    candidates = word_counts.join(shared, "skeleton", "semi")
    return (
        salted_join(candidates, totals, "word")
        .groupBy("skeleton")
        .agg(rarity.alias("rarity"))
    )


def _names_with_shared_skeleton(profiles: DataFrame, num_ids: int) -> DataFrame:
    """Return each id's names whose skeleton is shared with another id, with their ``rarity``."""
    names = profiles.select("customer_id", "name").dropna().distinct()
    names = materialize(names.withColumn("skeleton", name_skeleton(F.col("name"))))
    is_shared = F.min("customer_id") != F.max("customer_id")
    shared = (
        names.groupBy("skeleton").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return salted_join(
        names, materialize(_estimate_name_rarity(names, shared, num_ids)), "skeleton"
    )


def _assign_real_and_decoy_names(ids: DataFrame, num_ids: int) -> DataFrame:
    """Map each id to its name source: itself, and for the decoy the next id in a shuffled ring."""
    num_rings = max(math.ceil(num_ids / RING_SIZE), 1)
    window = Window.partitionBy(F.pmod(F.hash("customer_id"), num_rings))
    window = window.orderBy(F.xxhash64("customer_id"), "customer_id")
    next_id = F.coalesce(
        F.lead("customer_id").over(window), F.first("customer_id").over(window)
    )
    return (
        ids.withColumn("next_id", next_id)
        .selectExpr(
            "customer_id",
            "stack(2, false, customer_id, true, next_id) AS (decoy, named)",
        )
        .filter("NOT decoy OR named != customer_id")
    )


def _candidate_pairs(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Generate real and decoy pairs of ids with similar names, with their ``COMPARISON_COLUMNS``.

    Each combination of levels defines a blocking key, and block members are paired only with the
    block's minimum id. Any two ids that agree at some levels thus share a hub at those levels.
    """
    num_ids = ids.count()
    names = _names_with_shared_skeleton(profiles, num_ids).withColumnRenamed(
        "customer_id", "named"
    )
    assigned_names = salted_join(
        names, _assign_real_and_decoy_names(ids, num_ids), "named"
    )
    records = salted_join(profiles.drop("name"), assigned_names, "customer_id")
    blocks = []
    for rule in product(*[enumerate(levels) for levels in COMPARISON_LEVELS.values()]):
        blocking_key = F.array(*[column for _, columns in rule for column in columns])
        is_complete = F.size(F.array_compact(blocking_key)) == F.size(blocking_key)
        levels = [
            F.lit(level).alias(field)
            for field, (level, _) in zip(COMPARISON_LEVELS, rule)
        ]
        blocks.append(
            F.struct(F.when(is_complete, blocking_key).alias("block"), *levels)
        )
    block_members = materialize(
        records.select("decoy", "customer_id", "rarity", F.inline(F.array(*blocks)))
        .dropna()
        .distinct()
    )
    return (
        link_to_min_node(block_members, "customer_id")
        .groupBy("decoy", "customer_id", "hub")
        .agg(*[F.max(field).alias(field) for field in COMPARISON_COLUMNS])
    )


def learn_match_probabilities(pairs: DataFrame) -> DataFrame:
    """Estimate, per agreement pattern, the fraction of real pairs not explained by chance.

    Every decoy pair is a non-match with a colliding name. The non-match rate among real pairs is
    estimated from pairs that agree only on name, and is used to scale the decoy counts.
    """
    patterns = pairs.groupBy(*COMPARISON_COLUMNS).agg(
        F.count_if(~F.col("decoy")).alias("real"),
        F.count_if("decoy").alias("by_chance"),
    )
    name_only = (F.col("address_level") == 0) & (F.col("segment_level") == 0)
    name_window = Window.partitionBy("name_level", "rarity")
    real_name_only, decoy_name_only = (
        F.sum(F.when(name_only, F.col(count_col)).otherwise(0)).over(name_window)
        for count_col in ("real", "by_chance")
    )
    name_only_ratio = (real_name_only + PRIOR_PAIRS) / (decoy_name_only + PRIOR_PAIRS)
    non_match_rate = F.least(name_only_ratio, F.lit(1.0))
    fdr = (non_match_rate * F.col("by_chance") + PRIOR_PAIRS) / (
        F.col("real") + PRIOR_PAIRS
    )
    return patterns.withColumn("probability", F.greatest(1 - fdr, F.lit(0.0)))


def fuzzy_customer_matching(
    model: SalesModel, min_probability: float = 0.6
) -> DataFrame:
    """Cluster customer ids into buyers and sum their lifetime sales as ``buyer_sales``.

    Ids that differ only in case or surrounding spaces always match. ``match_probability`` is the
    highest probability among the id's links, or null for an unmatched id.
    """
    profiles = materialize(_build_profiles(model.raw))
    totals = materialize(model.customer_sales.select("customer_id", "total_sales"))
    ids = totals.select("customer_id")
    pairs = materialize(_candidate_pairs(profiles, ids))
    match_patterns = learn_match_probabilities(pairs).filter(
        F.col("probability") >= min_probability
    )
    fuzzy_matches = pairs.filter("NOT decoy").join(
        F.broadcast(match_patterns), COMPARISON_COLUMNS
    )
    id_matches = link_to_min_node(
        ids.withColumn("id", F.upper(F.trim("customer_id"))), "customer_id"
    )
    edges = materialize(
        fuzzy_matches.select("customer_id", "hub", "probability").union(
            id_matches.select("customer_id", "hub", F.lit(1.0))
        )
    )
    best_scores = (
        edges.select(
            F.explode(F.array("customer_id", "hub")).alias("customer_id"), "probability"
        )
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    customers = materialize(
        with_clusters(totals, edges.drop("probability")).join(
            best_scores, "customer_id", "left"
        )
    )
    buyers = customers.groupBy("master_id").agg(
        F.sum("total_sales").alias("buyer_sales")
    )
    return salted_join(customers, buyers, "master_id").select(
        "customer_id",
        "master_id",
        "cluster_size",
        "match_probability",
        "total_sales",
        "buyer_sales",
    )
