"""Synthetic text generators and helpers for tests."""

import random
import re
import string

import pyarrow.parquet as pq

SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ter",
    "su",
    "ré",
    "bo",
    "dan",
    "vi",
    "ße",
    "nu",
    "pal",
    "ig",
    "ot",
    "em",
    "wa",
]
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\0 \0\0",
    "a\u00a0b\u2003c\u0085d",
    "🙂 日本語 \ufeffÉ İ",
    "y" * 5000,
    "to be " * 400,
]


def generate_prose(seed, n_words):
    """Generate text in which about a third of the words are common function words and the rest are mostly rare."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(tokens)


def lower(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def words(text):
    """Split on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_dataset_columns(data_dir, name, *columns):
    """Read the given columns of a Parquet dataset as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
