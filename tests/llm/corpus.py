"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

from tests.support import table

_SYLLABLES = "ba ce di fo gu ha ke li mo nu ra se ti vo zü".split()
_WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document_key document row row_no lines runs hash fingerprint leader digest recipe findings "
    "votes draw score kept start count size a.b"
).split()


def words(seed, n_words):
    return random.Random(seed).choices(_WORDS, _WEIGHTS, k=n_words)


def prose(seed, n_words):
    """Generate text with twelve words per sentence and three sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed, n_words):
    """Generate low-quality text: a keyword list, symbols, all caps, or a repeated word or line."""
    tokens = words(seed, n_words)
    variants = [
        " | ".join(tokens),
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * n_words),
        "\n".join([prose(seed, 3)] * (n_words // 3)),
    ]
    return random.Random(seed).choice(variants)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "One"),
    (9005, "?!"),
    (
        9006,
        "Ünïcödé 字符 🙂 non\xa0breaking \x00 <|endoftext|> İß " + prose("signs", 60),
    ),
    (9007, prose("long", 100_000)),
    (9008, prose("repeated row", 80)),
    (9008, prose("repeated row", 80)),
    (9009, prose("reused id", 60)),
    (9009, prose("id reused", 60)),
    (None, prose("no id", 70)),
    (None, None),
    (-(2**63), prose("least id", 40)),
]


def with_conflicting_columns(spark, schema, rows, extra_cols=CONFLICTING_COLUMNS):
    extra_schema = "".join(f", `{name}` string" for name in extra_cols)
    return table(spark, schema + extra_schema, [(*row, *extra_cols) for row in rows])


def documents_table(spark, rows):
    """Create a three-partition DataFrame with `doc_id`, `text` and conflicting column names."""
    return with_conflicting_columns(
        spark, "doc_id bigint, text string", rows
    ).repartition(3)


def id_sort_key(doc_id):
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0
