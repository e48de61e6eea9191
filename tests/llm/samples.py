"""Synthetic texts and rows for testing the corpus operators."""

from __future__ import annotations

import random
from importlib.resources import files
from itertools import accumulate, product

import duckdb
import pyarrow as pa

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "an be chi do er fa gu in ka lo mer na or pi qua re sti to un ver".split()
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(_WORDS) + 5)))

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key rank group point draw norm offset distance kept ids lines host tree secrets fingerprint candidates "
    "pseudonyms n_words base_failed log_weight good class_id leads bytes block _salt _place col pos segment slot "
    "term word n letters"
).split()
EDGE_CASE_SCHEMA = (
    f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint, `a.b` int, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)


def prose(seed: int, words: int = 120) -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(str(seed)), []
    while words > 0:
        sentence_length = min(rng.randint(4, 16), words)
        sentence = " ".join(
            rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=sentence_length)
        ).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        words -= sentence_length
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text with one of four defects: symbols, all caps, menu separators, or repeated words."""
    words = prose(seed).split()
    corrupted = (
        " ".join(word + "#*$%"[n % 4] * 3 for n, word in enumerate(words)),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    )
    return corrupted[seed % 4]


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = rng.choice(("xa", "xo", "xu"))
    return " ".join(words)


LONG_TEXT = prose(-1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "😀 ñ 中文 e\u0301\0\r\n",
    LONG_TEXT,
    "a" * 50_000,
]
# Edge-case texts, a duplicate row, a duplicate ID with different texts, and a null ID.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, prose(-20))] * 2,
    (21, prose(-21)),
    (21, prose(-22)),
    (None, prose(-23)),
]


def with_extra_columns(docs: list[tuple]) -> list[tuple]:
    """Pad rows to match ``EDGE_CASE_SCHEMA``, with null language, source and length."""
    return [
        (*doc, None, None, None, 1, *["extra"] * len(CONFLICTING_COLUMNS))
        for doc in docs
    ]


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run a ``tabloom.llm`` reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(
            connection.sql(
                files("tabloom.llm").joinpath("sql", f"{name}.sql").read_text()
            )
        ).to_pylist()
