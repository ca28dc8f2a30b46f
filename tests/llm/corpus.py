"""Small test corpora. All texts, sites and credentials in this directory are synthetic."""

import random

import pyarrow as pa

from tillbook.llm.texts import Texts

DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    row member copy fingerprint leaks findings matches gaps score size group shard slot position
    piece start ids host kept anchor document n_tokens n_words features label text_key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "one",
    "  Two  WORDS\n",
    "a\n\na\n \n \na",
    "café café İstanbul ΟΔΟΣ straße \U0001f600\U0001f600",
    "no break    wide　  \n x \u0085  y\x1c \x00 z",
    "it's we'LL 'tis o'clock''s 3.14, 1,000!!! a--b x_y",
    "a  <|endoftext|>  b<|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "日本語の文 привет мир",
    "z" * 3000,
]


def word(rng):
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in syllables)


def prose(seed, num_words=120):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 10):
        sentence = " ".join(word(rng) for _ in range(min(10, num_words - start)))
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def documents(spark, texts, ids=None, sources=None, clashing=False):
    """Build a multi-partition documents DataFrame. ``ids`` defaults to a sequence starting at 0."""
    values = [
        range(len(texts)) if ids is None else ids,
        texts,
        sources or [None] * len(texts),
    ]
    columns = {
        name: pa.array(column, dtype)
        for (name, dtype), column in zip(DOCUMENT_TYPES.items(), values)
    }
    if clashing:
        columns |= dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["theirs"] * len(texts), pa.string())
        )
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def as_texts(texts):
    return Texts.of(pa.array([text or "" for text in texts], pa.string()))


def as_bytes(text):
    return (text or "").encode()
