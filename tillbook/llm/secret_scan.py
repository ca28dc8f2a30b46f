"""Detect and redact credentials using only Spark's built-in functions.

Broad regexes match candidates, most of them harmless: hashes, ids, placeholders, long words. A
random forest trained on labelled findings filters out those false positives.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.forest import Forest
from tillbook.sources.scratch import materialize

REDACTED = "<SECRET>"
CONTEXT_CHARACTERS = 48
FINDING_COLUMNS = ("candidate", "before", "after", "path")

# A candidate is a private key block, a password in a URL, the right-hand side of an assignment,
# or any long token. No quantifier backtracks twice, so matching runs in linear time.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
# Inside JSON or a string literal, the line breaks of a key block are escaped.
_BREAK = r"(?:\s|\\[rn])*+"
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:{_BREAK}(?:{_KEY_HEADER}|[\w+/=]{{16,}}+))*+"
    rf"(?:(?:{_BREAK}[\w+/=]++){{0,2}}+{_BREAK}-----END {_KEY_LABEL})?"
)
_URL_PASSWORD = r""":(?<=://[^\s/:@]{0,64}:)[^\s/"']{6,}(?=@)"""
_ASSIGNMENT = r"[=:]>?[ \t]{0,4}+"
_QUOTED = r"""["'][^\s"']{6,}+(?=["'])"""
# @&? are part of a value that runs to the end of the word; otherwise they are URL delimiters.
_WHOLE_WORD = r"""[^\s"'`,;:=<>(){}\[\]]{6,}+(?![^\s,;])"""
_URL_PART = r"""[^\s"'`,;:@&?=<>(){}\[\]]{6,}+"""
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}"
_PADDING = r"""(?:={1,2}+(?![\w"'+/]))?"""
CANDIDATE_PATTERN = (
    f"{_PRIVATE_KEY}|{_URL_PASSWORD}"
    f"|{_ASSIGNMENT}(?!-----|//)(?:{_QUOTED}|{_WHOLE_WORD}|{_URL_PART}{_PADDING})"
    f"|{_LONG_TOKEN}{_PADDING}"
)
_ASSIGNMENT_PREFIX = rf"""^(?:{_ASSIGNMENT}["']?)?"""

# Documented prefixes of common services' API keys, JWTs and private key blocks.
_ISSUER_PREFIX = (
    r"^(?:A[KS]IA|AIza|gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k[_-]|eyJ|-----B)"
)

# Keywords in a candidate's context or path that help classify it.
_CREDENTIAL_WORDS = (
    r"token|secret|passw|pwd|passphrase|credential|bearer|auth(?!or\b)|key"
)
_DIGEST_WORDS = (
    r"sha-?\d|md5|hash|commit|checksum|digest|etag|revision|integrity|(?<![a-tv-z])id\b"
)
_SAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|mock"
_TEST_PATHS = r"test|spec|fixture|example|docs?/|readme|\.md$|lock"
_CONFIG_PATHS = (
    r"\.env|config|settings|credential|secret|\.ya?ml$|\.ini$|\.properties$|\.pem$"
)

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY = """
    access account admin api application auth base build change class client code config connection
    content context create current data database default delete demo dummy environ error example
    factory fake field file format function get goes handler header here hidden index input insert
    item key list load local manager message method model name new none null number object option
    output password path placeholder private process project provider public read redacted replace
    request required response result sample secret server service session set setting string system
    test text the this todo token type update user value variable version with write your
""".split()


def _matches_ignore_case(text: Column, pattern: str) -> Column:
    return text.rlike(f"(?i){pattern}")


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build the feature vector for a struct of ``FINDING_COLUMNS``, which must all be non-null."""
    candidate, before, after, path = (finding[name] for name in FINDING_COLUMNS)
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def is_preceded_by(pattern: str) -> Column:
        return _matches_ignore_case(before, rf"(?:{pattern})\w*\W*$")

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    context = F.concat_ws(" ", before, after)
    features = {
        "length": length,
        "class_transitions": matches_per_char(
            r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"
        ),
        "digit_transitions": matches_per_char(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "character_transitions": matches_per_char(r"(.)\1*+"),
        "digits": match_coverage("[0-9]"),
        "capitals": match_coverage("[A-Z]"),
        "hexadecimal": match_coverage("[0-9a-fA-F]"),
        "separators": match_coverage(r"[_./\[\]<>{}-]"),
        "escapes": match_coverage(r"\\"),
        "dictionary_coverage": match_coverage(f"(?i){dictionary_pattern}"),
        "dotted_name": candidate.rlike(r"^\w++(?:\.\w++)++$"),
        "mail_address": candidate.rlike(r"^[\w.+-]++@[\w-]++(?:\.[A-Za-z-]++)++\.?$"),
        "issuer_prefix": candidate.rlike(_ISSUER_PREFIX),
        "test_path": _matches_ignore_case(path, _TEST_PATHS),
        "config_path": _matches_ignore_case(path, _CONFIG_PATHS),
        "assigned": before.rlike(rf"""{_ASSIGNMENT}["']?$"""),
        "called": after.rlike(r"^[(\[]"),
        "after_backslash": before.endswith("\\"),
        "url_password": before.rlike(r"://[^\s/:]*:$") & after.startswith("@"),
        "named_credential": is_preceded_by(_CREDENTIAL_WORDS),
        "named_digest": is_preceded_by(_DIGEST_WORDS),
        "credential_nearby": _matches_ignore_case(context, _CREDENTIAL_WORDS),
        "sample_nearby": _matches_ignore_case(
            context, rf"(?<![.@a-z])(?:{_SAMPLE_WORDS})(?!\.\w)"
        ),
    }
    return F.array(*[feature.cast("double") for feature in features.values()])


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: Sequence[str]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 100_000,
    num_trees: int = 20,
    max_depth: int = 9,
) -> SecretModel:
    """Train a classifier to predict ``is_secret`` from a ``candidate``, the text ``before`` and
    ``after`` it, and its ``path``. ``list_findings`` returns these columns for labelling.

    Uses at most ``max_findings`` distinct findings, sampled by hash. Null strings are treated as
    empty and rows with null labels are dropped. With no training data, the model classifies every
    candidate as a secret.
    """
    finding = F.struct(
        *[F.coalesce(name, F.lit("")).alias(name) for name in FINDING_COLUMNS]
    )
    labelled = findings.select(
        finding.alias("finding"), F.col("is_secret").alias("label")
    )
    sample_key = F.xxhash64("finding", "label")
    sample = labelled.dropna().distinct().orderBy(sample_key).limit(max_findings)
    examples = sample.select(
        _extract_features(F.col("finding"), dictionary).alias("features"), "label"
    )
    return SecretModel(
        Forest.fit(materialize(examples), num_trees, max_depth), tuple(dictionary)
    )


def _prefix_sums(array_col: str) -> Column:
    """Compute the prefix sums of an array column in O(log n) passes."""
    size = F.size(array_col)

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), sums
        )
        return F.zip_with(sums, F.slice(shifted, 1, F.size(sums)), lambda x, y: x + y)

    exponents = F.sequence(F.lit(0), F.log2(F.greatest(size, F.lit(1))).cast("int"))
    return F.aggregate(exponents, F.col(array_col), add_shifted)


def _match_to_finding(context: Column) -> Column:
    """Convert a match to a finding, splitting any assignment prefix (``= "``) into ``lead``."""
    prefix = F.regexp_extract(context["match"], _ASSIGNMENT_PREFIX, 0)
    before = F.concat(context["previous"], context["gap"], prefix)
    return F.struct(
        prefix.alias("lead"),
        F.substr(context["match"], F.length(prefix) + 1).alias("candidate"),
        F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.left(context["next_gap"], F.lit(CONTEXT_CHARACTERS)).alias("after"),
        context["path"].alias("path"),
    )


def _with_candidates(documents: DataFrame, path: str | None) -> DataFrame:
    """Return each ``row`` with its regex ``matches``, surrounding ``gaps`` and ``findings``."""
    text = F.col("row.text")
    num_matches = F.size("matches")
    source_path = F.col("row")[path].cast("string") if path else F.lit(None)
    contexts = F.arrays_zip(
        F.col("matches").alias("match"),
        F.slice(F.array_prepend("matches", ""), 1, num_matches).alias("previous"),
        F.slice("gaps", 1, num_matches).alias("gap"),
        F.slice("gaps", 2, num_matches).alias("next_gap"),
        F.array_repeat(F.coalesce(source_path, F.lit("")), num_matches).alias("path"),
    )
    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0
    )
    gaps = F.when(num_matches > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
        F.array(text)
    )
    return (
        documents.select(F.struct("*").alias("row"))
        .withColumn("matches", matches)
        .withColumn("gaps", gaps)
        .withColumn("findings", F.transform(contexts, _match_to_finding))
    )


def list_findings(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate, with ``doc_id`` and ``FINDING_COLUMNS``, for labelling."""
    findings = _with_candidates(documents, path).select(
        "row.doc_id", F.inline("findings")
    )
    return findings.select("doc_id", *FINDING_COLUMNS)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact ``text`` and add ``findings`` to every row, in one pass without a shuffle.

    Each finding has the candidate's zero-based ``start`` and ``length`` in characters of the
    original text, its ``score``, and ``is_secret`` (``score >= min_score``). Secrets are replaced
    with ``<SECRET>``. ``path`` names the column holding each document's source path, where null
    means unknown. Null text stays null; null and empty texts have no findings.
    """

    def redact_part(part: Column) -> Column:
        redacted = F.concat(part["findings"]["lead"], F.lit(REDACTED))
        replacement = F.when(part["scores"] >= min_score, redacted).otherwise(
            part["matches"]
        )
        return F.concat_ws("", part["gaps"], replacement)

    def format_finding(part: Column) -> Column:
        length = F.length(part["findings"]["candidate"])
        return F.struct(
            (part["ends"] - length).alias("start"),
            length.alias("length"),
            part["scores"].alias("score"),
            (part["scores"] >= min_score).alias("is_secret"),
        )

    part_lengths = F.zip_with(
        "matches",
        F.slice("gaps", 1, F.size("matches")),
        lambda match, gap: F.length(match) + F.length(gap),
    )
    features = F.transform(
        "findings", lambda finding: _extract_features(finding, model.dictionary)
    )
    scores = F.expr(f"transform(features, x -> {model.forest.sql('x')})")
    parts = F.transform(
        F.arrays_zip("gaps", "matches", "findings", "scores"), redact_part
    )
    text = F.when(F.size("matches") > 0, F.array_join(parts, "")).otherwise(
        F.col("row.text")
    )
    findings = F.transform(F.arrays_zip("findings", "scores", "ends"), format_finding)
    return (
        _with_candidates(documents, path)
        .withColumns({"features": features, "advances": part_lengths})
        .withColumns({"scores": scores, "ends": _prefix_sums("advances")})
        .select(
            F.col("row")
            .withField("text", text)
            .withField("findings", findings)
            .alias("row")
        )
        .select("row.*")
    )
