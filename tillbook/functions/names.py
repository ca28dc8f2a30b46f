"""Increasingly aggressive normalizations for matching misspelled customer names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.csv import LATIN_1

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Lowercase accented Latin-1 letters and their ASCII equivalents.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN_LETTERS = "aaaaaaceeeeiiiinoooooouuuuyy"


def match_name(name: Column) -> Column:
    """Lowercase ASCII letters and remove regular and no-break spaces; keep all other characters."""
    return F.translate(name, ascii_uppercase + " " + NO_BREAK_SPACE, ascii_lowercase)


def repair_encoding(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1, leaving other text unchanged."""
    as_utf_8 = F.try_validate_utf8(F.encode(text, LATIN_1).cast("string"))
    return F.coalesce(F.when(~text.rlike(r"[^\x00-\xff]"), as_utf_8), text)


def canonical_name(name: Column) -> Column:
    """Repair a name's encoding, lowercase it, strip accents and punctuation, and sort its words."""
    lowercased = F.replace(F.lower(repair_encoding(name)), F.lit("ß"), F.lit("ss"))
    unaccented = F.translate(lowercased, ACCENTED_LETTERS, PLAIN_LETTERS)
    words = F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_join(F.sort_array(words), " ")


def name_skeleton(canonical: Column) -> Column:
    """Reduce a canonical name to a typo-tolerant match key.

    Remove non-initial vowels and spaces, and collapse repeated letters.
    """
    consonants = F.regexp_replace(canonical, r"\B[aeiouy]| ", "")
    return F.regexp_replace(consonants, r"(\p{L})(?=\1)", "")
