"""Test secret scanning. All keys and passwords are fake; most are derived from a seeded hash."""

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows
from tillbook.llm import queries
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import (
    REDACTED,
    list_findings,
    scan_secrets,
    train_secret_model,
)
from tillbook.sources.scratch import materialize


def hexadecimal(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def encoded(seed, length):
    text = base64.b64encode(hashlib.sha512(str(seed).encode()).digest()).decode()
    return re.sub(r"\W", "", text)[:length]


KEY_BLOCK = "\n".join(
    [
        "-----BEGIN RSA PRIVATE KEY-----",
        encoded(1, 64),
        "QQ==",
        "-----END RSA PRIVATE KEY-----",
    ]
)
ENCRYPTED_BLOCK = KEY_BLOCK.replace(
    "\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0F3A\n\n", 1
)
PGP_BLOCK = KEY_BLOCK.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK").replace(
    "==", "==\n=ab1D"
)
SECRETS = [
    ('so then token = "{}" and on', hexadecimal(1)),
    ('LOUD!! TOKEN = "{}"!! TEXT', hexadecimal(2).upper()),
    ("export STORAGE_SECRET_ACCESS_KEY={}\n", encoded(3, 40)),
    ('{{"apiKey": "{}"}}', encoded(4, 32)),
    ("curl -H 'Authorization: Bearer {}'", encoded(5, 44)),
    ("I pasted {} by mistake", "ghp_" + encoded(6, 36)),
    ("mysql://root:{}@db.invalid/shop", "Wobblet482"),
    ("db_password: {}", "k3#Vq9!xT2mz"),
    ("key: {}\nthanks", KEY_BLOCK),
    ('{{"private_key": "{}\\n"}}', KEY_BLOCK.replace("\n", "\\n")),
    ("here it is\n{}\nthanks", ENCRYPTED_BLOCK),
    ("{}", PGP_BLOCK),
    ("PASSWORD={}\nUSER=me", "p@9xW2&kQ71z"),
    ("password: {}", "Wobblet4@82x?z"),
    ("mysql://root:{}@db.invalid/shop", "Wob@let482"),
    ("https://api.invalid/find?token={}&page=2", encoded(10, 32)),
]
NON_SECRETS = [
    f"fixed in commit {hexadecimal(7)} last week",
    f'sha256 = "{hexadecimal(8)}{hexadecimal(9)[:24]}"',
    "request_id: 3f2b8c1e-9a47-4d05-b6e3-71c0d5a8f942",
    'api_key = "YOUR_API_KEY_HERE"',
    "token = settings.access_token",
    'password = "xxxxxxxxxxxxxxxx"',
    f'token = "{REDACTED}"',
    "the Donaudampfschifffahrtsgesellschaft was founded early",
    "Note: everything is fine",
    "auth = base64.b64encode(pair)",
    "client_secret = UTF8Reader().read(stream)",
    "JOIN b ON t1.key = t2.key",
    "SERVER_AUTH = '1.3.6.1.5.5.7.3.1'",
    r"options\x1a:\n\x0cOptionsEntry\x12\x10\n\x03key",
    "contact: wobblet482@mail.invalid",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, model):
    texts = [template.format(secret) for template, secret in SECRETS]
    rows = scan_secrets(
        documents(spark, texts + NON_SECRETS), model, "source"
    ).collect()
    expected = [template.format(REDACTED) for template, _ in SECRETS] + NON_SECRETS
    assert [row.text for row in rows] == expected
    assert all(row.findings for row in rows)
    for text, (_, secret), row in zip(texts, SECRETS, rows):
        assert [text[f.start :][: f.length] for f in row.findings if f.is_secret] == [
            secret
        ]


def test_model_classifies_held_out_findings(spark, model):
    holdout_df = generate_synthetic_findings(spark, 1500, seed=1)
    closing_quote = F.regexp_extract("before", "[\"']?$", 0)
    df = holdout_df.withColumn(
        "text", F.concat("before", "candidate", closing_quote, "after")
    )
    is_flagged = F.array_contains("findings.is_secret", True).cast("int")
    rates = (
        scan_secrets(materialize(df), model, "path")
        .groupBy("is_secret")
        .agg(F.avg(is_flagged))
    )
    rates = dict(rates.collect())
    assert rates[True] >= 0.97 and rates[False] <= 0.03


def test_handles_edge_case_rows_and_text_with_thousands_of_secrets(spark, model):
    lines = [
        f'é\U0001f600 secret = "{hexadecimal(number)}"\n' for number in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, "=" * 10**5, ': "' + "a" * 10**5, "".join(lines)]
    df = documents(spark, texts, [None] * len(texts), clashing=True)
    *edge_rows, secrets_row = scan_secrets(df, model, "source").collect()
    assert [row.text for row in edge_rows] == texts[:-1] and edge_rows[
        0
    ].findings == edge_rows[1].findings == []
    assert secrets_row.text.count(REDACTED) == 3000 and secrets_row.matches == "theirs"
    assert [f.start for f in secrets_row.findings] == [13 + 55 * i for i in range(3000)]
    assert not scan_secrets(documents(spark, []), model).collect()


def test_regex_handles_very_long_key_blocks_and_url_credentials(spark, model):
    pem_header = "-----BEGIN PRIVATE KEY-----"
    texts = [
        pem_header + f"\\n{encoded(1, 64)}" * 20_000,
        pem_header + "\\n" * 10**5,
        "://a:" * 10**4,
        "://a:" + "b" * 10**5,
        "x = " + "a." * 10**5,
    ]
    rows = scan_secrets(documents(spark, texts), model).collect()
    assert rows[0].text == REDACTED
    assert [len(row.findings) for row in rows] == [1, 1, 0, 1, 1]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, small_dir, model, capsys):
    scan_secrets(queries.read_table(spark, small_dir), model, "source").explain()
    assert not re.search(
        "Python|Arrow|Pandas|UDF|RDD|Exchange", capsys.readouterr().out
    )


def test_model_trained_on_custom_labels_classifies_by_path(spark):
    texts = [f'token = "{hexadecimal(number)}"' for number in range(200)]
    df = documents(spark, texts, sources=["tests/data.py", "src/app.py"] * 100)
    labelled_df = list_findings(df.where("doc_id < 100"), "source").withColumn(
        "is_secret", F.when(F.col("doc_id") > 3, F.col("doc_id") % 2 == 1)
    )
    scanned_df = scan_secrets(
        df.where("doc_id >= 100"), train_secret_model(labelled_df), "source"
    )
    redacted_df = scanned_df.where(F.col("text").contains(REDACTED)).select("doc_id")
    assert collect_rows(redacted_df) == [(doc_id,) for doc_id in range(101, 200, 2)]


def test_empty_training_set_redacts_every_candidate(spark):
    empty_df = list_findings(documents(spark, [])).withColumn("is_secret", F.lit(True))
    scanned_df = scan_secrets(
        documents(spark, NON_SECRETS[:1]), train_secret_model(empty_df)
    )
    assert scanned_df.first().text == f"fixed in commit {REDACTED} last week"


def test_redacts_only_injected_tokens_in_sample_corpus(spark, large_dir, model):
    df = queries.read_table(spark, large_dir)
    token_pattern = r'(?i)(?<=token = ")[0-9a-f]{40}'
    expected_df = df.withColumn(
        "expected", F.regexp_replace("text", token_pattern, REDACTED)
    )
    counts_df = scan_secrets(expected_df, model, "source").agg(
        F.count_if(F.col("text").contains(REDACTED)),
        F.count_if(F.expr("text != expected")),
    )
    num_redacted, num_mismatched = counts_df.first()
    assert num_redacted > 100 and num_mismatched == 0
