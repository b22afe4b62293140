"""Small test corpora. All prose, junk and edge-case text is synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.support.frames import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 345 !?",
    "same line\nsame line\n same line\nsame line\r\n\n\n",
    "Ünï cödé no break wide\u0085next 日本語 🙂 é İstanbul ΣΑΣ \0 nul \x1c",
    "don't <|endoftext|> DON'T<|startoftext|>, it's 1,024.5 (really)...",
    "a" * 700,
]


def prose(
    random: Random, n_words: int, syllables: str = "ta ne ri so lu mé ka bi do vu an er"
) -> str:
    """Generate random pseudo-words, grouped into sentences and lines."""
    parts = syllables.split()
    words = (
        "".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in words
    ).strip()


def junk(random: Random, n_words: int) -> str:
    """Generate low-quality text with excess symbols, all caps or menu separators."""
    words = prose(random, n_words).split(" ")
    return random.choice(
        ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)]
    )


def make_labelled_corpus(n_docs: int, seed: int) -> list[tuple[int, str, int]]:
    """Return ``(doc_id, text, label)`` rows; every fourth document is junk and has label 0."""
    random = Random(seed)
    generators = [junk, prose, prose, prose]
    texts = (
        generators[doc_id % 4](random, random.randint(40, 200))
        for doc_id in range(n_docs)
    )
    return [(doc_id, text, int(doc_id % 4 > 0)) for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a null id, a duplicate row, and an id with two texts."""
    random = Random(1)
    duplicate_text = prose(random, 60)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(random, 120_000)]),
        (None, prose(random, 50)),
    ]
    return [*rows, (50, duplicate_text), (50, duplicate_text), (50, prose(random, 40))]


def with_conflicting_columns(df, *names):
    """Add dummy columns for ``names`` and for names that operators use internally or that need quoting."""
    internal_names = (
        "doc",
        "variant",
        "start",
        "end",
        "size",
        "count",
        "node",
        "label",
        "row",
        "id",
        "host",
        "first",
        "a.b`c",
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*names, *internal_names)
            if name not in df.columns
        }
    )


def documents(spark, rows, *conflicting_names):
    return with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA).repartition(3), *conflicting_names
    )
