"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tho", "su", "vé", "ña", "pir", "ed", "qua", "zu")

# Generates text from characters that the tokenization rules treat specially.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*"aZ9 '.!\n\t\r\x1c\x85\xa0\u1680\u2003\u3000é日😀", "'s", "'ll", "  "]
    )
).map("".join)

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "count",
        "salt",
        "part",
        "node",
        "root",
        "document",
        "digest",
        "fingerprint",
        "kept",
        "score",
        "ids",
    ),
    *(
        "route",
        "passages",
        "source_row",
        "n_words",
        "n_removed",
        "start",
        "minhashes",
        "block",
        "in_target",
        "toxic",
    ),
)


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate ids, duplicate rows, null, blank and very long text, and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, random_text(903, 70)),
        (None, random_text(904, 70)),
        (904, random_text(904, 70)),
        (905, random_text(905, 70)),
        (905, random_text(905, 70)),
        (906, random_text(906, 70)),
        (906, random_text(907, 70)),
        (-908, "one"),
        (2**62, "It's  two\n\n"),
        (910, "ÉTÉ  \u00a0 x\u2003\u2003y <|endoftext|> 😀\x00 日本語。 1234 \n"),
        (911, random_text(911, 60_000)),
        (912, "ab" * 3000),
    ]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name that could collide with an operator's columns."""
    docs = make_df(spark, "doc_id long, text string", *rows).repartition(n_partitions)
    return docs.withColumns({name: lit(f"own {name}") for name in CLASHING_NAMES})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
