"""Helpers for building small corpora. All test text is synthetic, and some is deliberately malformed."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ra ma ka na la sa pa ti ri",
    "bb": "ber ken sch ung ter ach lich ein ge zu",
    "cc": "eau oi é ment tion le qu'ai çon re è",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nthree",
    "nul\x00inside and no-break space, em space\x1cand\x85others",
    "😀 𝔘𝔫𝔦 ΣΊΣΥΦΟΣ İstanbul é 漢字",
    "x" * 70_000,
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang].split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edited_words = words(text)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = generate_text(rng, 1)
    return " ".join(edited_words)


def uppercase_and_punctuate(text: str) -> str:
    return " ".join(f"{word.upper()}!!" for word in words(text))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row[:4], row[4] or 0) for row in rows]
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """
        row whole_text size copies kept n_words score label turn spans masked tokens set_id ids salt
        shard start length layout runs vector node block source_key seed epochs target fingerprint
    """
    new_columns = [name for name in names.split() if name not in df.columns]
    return df.withColumns(dict.fromkeys(new_columns, lit("clash")))
