"""Synthetic labelled findings to bootstrap the model until enough real findings are triaged.

No value here is a real credential. Positive examples are random characters in published key
formats, embedded in contexts typical of code, logs and prose. Negative examples mimic common
scanner false positives.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.secret_scan import CONTEXT_CHARACTERS, DICTIONARY

_HEX = string.digits + "abcdef"
_BASE62 = string.ascii_letters + string.digits
_LETTERS = "aeiou" * 3 + string.ascii_lowercase

_KEY_NAMES = "token TOKEN api_key API_KEY secret client_secret accessToken auth SECRET_KEY".split()
_PASSWORD_NAMES = "password PASSWORD passwd db_password pwd passphrase".split()
_DIGEST_NAMES = (
    "commit sha256 sha1 md5 checksum ETag request_id id uuid integrity digest".split()
)
_OTHER_NAMES = "name title Note class href src type version phone time author".split()
_MAIL_NAMES = "email contact From mailto user auth_user key_owner".split()
_ASSIGNMENTS = ("=", " = ", ' = "', '="', " = '", ": ", ': "', '": "', " => '")
_INLINE_PREFIXES = (
    "Authorization: Bearer ",
    "my token is ",
    "use the key ",
    "the secret ",
    "--token ",
)
_URL_LOGINS = ("postgres://app:", "https://deploy:", "redis://:", "mongodb://admin:")
_PLACEHOLDERS = (
    "<SECRET>",
    "********",
    "changeme",
    "${API_TOKEN}",
    "$PASSWORD",
    "<your-token>",
)
_LIVE_PATHS = (
    "",
    "web",
    "forum/post/81",
    "src/client.py",
    ".env",
    "config/prod.yaml",
    "run.log",
)
_TEST_PATHS = ("tests/test_login.py", "docs/start.md", "README.md", "examples/demo.js")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _concat_sql(*exprs: str) -> str:
    return f"concat({', '.join(exprs)})"


class _SeededRandomSql:
    """Builder for pseudorandom SQL expressions, seeded by row ``id`` for reproducibility."""

    def __init__(self):
        self._throws = count()

    def below(self, limit: int, *salt_exprs: str) -> str:
        """Return SQL for a random integer in ``[0, limit)``."""
        return f"int(pmod(xxhash64({', '.join(['id', str(next(self._throws)), *salt_exprs])}), {limit}))"

    def either(self, *exprs: str) -> str:
        """Return SQL that picks one of the given SQL expressions at random."""
        return f"elt(1 + {self.below(len(exprs))}, {', '.join(exprs)})"

    def one_of(self, values: Sequence[str]) -> str:
        """Return SQL that picks one of the given literal strings at random."""
        return self.either(*map(_literal, values))

    def several(
        self, choices: Sequence[str], min_count: int, max_count: int, sep: str = ""
    ) -> str:
        """Return SQL that samples characters or words with replacement and joins them."""
        choice = f"split({_literal(' '.join(choices))}, ' ')[{self.below(len(choices), 'place')}]"
        positions = (
            f"sequence(1, {min_count} + {self.below(max_count - min_count + 1)})"
        )
        return f"array_join(transform({positions}, place -> {choice}), {_literal(sep)})"


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings labelled ``is_secret``, in the schema ``train_secret_model`` expects."""
    rng = _SeededRandomSql()
    either = rng.either
    one_of = rng.one_of
    sample = rng.several

    def build_assignment(names: Sequence[str]) -> str:
        return _concat_sql(one_of(names), one_of(_ASSIGNMENTS))

    capitalised = [word.capitalize() for word in DICTIONARY]
    term = either(sample(DICTIONARY, 1, 1), sample(_LETTERS, 1, 8))
    numbered = _concat_sql(sample(_LETTERS, 1, 6), sample(string.digits, 1, 3))
    uuid_parts = [sample(_HEX, size, size) for size in (8, 4, 4, 4, 12)]
    column_exprs = {
        "prose": _concat_sql(
            sample(_LETTERS, 2, 9), "' '", sample(_LETTERS, 2, 9), "' '"
        ),
        "hexadecimal": either(
            sample(_HEX, 32, 64),
            sample(_HEX.upper(), 32, 64),
            f"concat_ws('-', {', '.join(uuid_parts)})",
        ),
        "encoded": either(
            sample(_BASE62, 16, 48), _concat_sql(sample(_BASE62 + "+/", 27, 86), "'='")
        ),
        "issued": either(
            _concat_sql("'AKIA'", sample(string.ascii_uppercase + "234567", 16, 16)),
            _concat_sql(
                one_of(("ghp_", "AIza", "glpat-", "sk_live_")), sample(_BASE62, 20, 36)
            ),
            _concat_sql(
                "'xoxb-'", sample(string.digits, 12, 12), "'-'", sample(_BASE62, 24, 24)
            ),
            _concat_sql(
                "'eyJ'", sample(_BASE62, 33, 33), "'.eyJ'", sample(_BASE62, 60, 150)
            ),
            _concat_sql(
                "'-----BEGIN PRIVATE KEY-----\\n'", sample(_BASE62 + "+/", 64, 400)
            ),
        ),
        "password": either(
            sample(_BASE62 + string.digits * 2 + "!#%*@&?", 10, 20),
            _concat_sql(
                f"initcap({sample(_LETTERS, 4, 9)})", sample(string.digits + "!", 2, 4)
            ),
        ),
        "identifier": either(
            sample(DICTIONARY, 2, 5, "_"),
            f"upper({sample(DICTIONARY, 2, 5, '_')})",
            sample(DICTIONARY, 2, 4, "."),
            sample(DICTIONARY, 3, 6, "/"),
            sample(capitalised, 2, 5),
        ),
        "attribute": either(
            _concat_sql(numbered, "'.'", term),
            _concat_sql(term, "'.'", numbered),
            _concat_sql(numbered, "'_'", sample(_LETTERS, 3, 12), "'.'", term),
            _concat_sql(
                numbered, "'.'", sample(capitalised, 1, 3), sample(string.digits, 1, 2)
            ),
            sample(string.digits, 4, 9, "."),
        ),
        "function": either(
            _concat_sql(term, "'_'", numbered),
            _concat_sql(f"upper({numbered})", sample(capitalised, 1, 2)),
        ),
        "escaped": _concat_sql(
            sample(_HEX, 2, 6, "\\x0"), _literal("\\n"), sample(capitalised, 1, 3)
        ),
        "after_escape": _concat_sql(
            "'x'", sample(_HEX, 2, 2), sample(capitalised, 3, 5)
        ),
        "mail_address": _concat_sql(
            either(term, numbered),
            "'@'",
            sample(_LETTERS, 3, 9),
            one_of((".test", ".invalid")),
        ),
        "placeholder": either(
            one_of(_PLACEHOLDERS),
            _concat_sql(
                one_of(("", "ghp_", "sk-")),
                f"repeat({one_of('xX0')}, 12 + {rng.below(30)})",
            ),
        ),
        "word": sample(_LETTERS, 6, 40),
        "number": either(
            sample(string.digits, 6, 24), sample(string.digits + ".-", 6, 16)
        ),
        "key_name": either(
            build_assignment(_KEY_NAMES),
            build_assignment(_KEY_NAMES),
            one_of(_INLINE_PREFIXES),
        ),
        "password_name": build_assignment(_PASSWORD_NAMES),
        "digest_name": either(
            build_assignment(_DIGEST_NAMES), _concat_sql(one_of(_DIGEST_NAMES), "' '")
        ),
        "other_name": either(build_assignment(_OTHER_NAMES), "''"),
        "login": one_of(_URL_LOGINS),
    }
    token = either("hexadecimal", "encoded")
    cased_word = either("word", "upper(word)", "initcap(word)")
    credential_prefix = either("key_name", "password_name", "login")
    any_prefix = either("key_name", "password_name", "other_name")
    email_prefix = build_assignment(_MAIL_NAMES)
    dummy_prefix = _concat_sql(
        one_of(("dummy ", "fake ", "for example, ", "mock_")), "key_name"
    )
    # Each template is (candidate, preceding text, path, is_secret).
    any_path = one_of(_LIVE_PATHS + _TEST_PATHS)
    templates = [
        ("hexadecimal", "key_name", any_path, True),
        (token, credential_prefix, any_path, True),
        ("issued", either("key_name", "other_name"), any_path, True),
        ("password", either("password_name", "login"), any_path, True),
        (token, "digest_name", any_path, False),
        (either(token, "number", "password"), "other_name", any_path, False),
        (token, dummy_prefix, one_of(_TEST_PATHS), False),
        (either("identifier", "placeholder"), credential_prefix, any_path, False),
        (
            either("identifier", cased_word),
            either("other_name", "digest_name"),
            any_path,
            False,
        ),
        (cased_word, either("''", one_of(_INLINE_PREFIXES)), any_path, False),
        (either("attribute", "function"), any_prefix, any_path, False),
        (
            either("escaped", "mail_address"),
            either(any_prefix, email_prefix),
            any_path,
            False,
        ),
        ("after_escape", _literal("\\"), any_path, False),
    ]
    when_clauses = " ".join(
        f"WHEN {index} THEN struct({value} AS candidate, {prefix} AS name, {path} AS path, "
        f"{label} AS is_secret)"
        for index, (value, prefix, path, label) in enumerate(templates)
    )
    is_call = f"candidate = function OR candidate = attribute AND {rng.below(2)} = 0"
    suffix = f"CASE WHEN name = login THEN '@db.invalid/' WHEN {is_call} THEN '(' ELSE ' ' END"
    return (
        spark.range(seed << 32, (seed << 32) + num_rows, numPartitions=4)
        .selectExpr("id", *[f"{sql} AS {name}" for name, sql in column_exprs.items()])
        .selectExpr(
            "*", f"inline(array(CASE id % {len(templates)} {when_clauses} END))"
        )
        .selectExpr(
            "candidate",
            f"right(prose || name, {CONTEXT_CHARACTERS}) AS before",
            f"{suffix} || prose AS after",
            "path",
            "is_secret",
        )
    )
