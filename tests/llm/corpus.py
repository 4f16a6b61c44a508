"""Edge-case test documents and a helper for comparing results with SQL over the corpus tables."""

import random

import duckdb
from pyspark.sql import DataFrame

from tests.comparing import assert_rows_equal

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts that are null, blank, duplicated, very long, or contain unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Two WORDS",
    "123 456 !!! ***",
    "ÉTÉ Straße İstanbul ΟΔΟΣ 漢字かな 😀 é no break\x85next line\x1cfile\x00nul",
    "line\n\nline\n line\r\nline\r\n",
    "a" * 70_000,
    " ".join(f"w{i % 9973}" for i in range(80_000)),
]

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi na no ra ri shi yo wa ko".split(),
    "bb": "ber gen sch und ein lich ung ver hof dor ü ach pf zw eit ß".split(),
    "cc": "ра но ст ко ли же ще ов пр ди ть бы мо чу зв ям".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in one of three synthetic languages."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return (
        " ".join(
            f"{word}." if i % 9 == 8 else word for i, word in enumerate(words)
        ).rstrip(".")
        + "."
    )


def assert_columns_match_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Compare only the columns selected by ``sql``; extra columns in ``actual`` are ignored."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert_rows_equal(actual.select(*expected.columns), expected.fetchall())
