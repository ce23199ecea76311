"""Small test corpora. All words and texts are synthetic."""

import random

from snapledger.schema import COUNT, TEXT, table
from snapledger.sources.tables import local_table

# Column names the operators use internally. Tests add unrelated input columns with these names to check for collisions.
CONFLICTING_COLUMNS = "row place size kept score shard text_hash document position positions component member lot _salt".split()


def generate_words(
    rng, count, syllables=("ka", "lo", "mi", "ten", "ru", "sa", "vel", "do", "nä", "pi")
):
    """Return a list of random synthetic words."""
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def replace_random_words(rng, words, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by new words."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_edge_case_texts():
    """Return edge-case texts keyed by id: nulls, blanks, ties, non-Latin scripts and very long documents."""
    rng = random.Random(0)
    passage = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 40_000))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        None,
        "one",
        "One",
        "one two",
        "o ne",
        "🙂 口 \x00 a b c \x1c",
    ]
    texts += [
        passage,
        passage,
        f"\n{passage.replace(' ', '  ')}\t",
        f"start {passage} {passage} end",
        passage.upper(),
    ]
    texts += [long_text, f"{long_text} more", "x" * 70_000, "ha " * 900, "é" * 300]
    ids = [-(2**63), -5, 0, 2**63 - 1, *range(len(texts) * 7, 0, -7)]
    return dict(zip(ids, texts))


def make_documents_df(spark, texts, **extra_columns):
    """Build a multi-partition DataFrame from texts keyed by id. Extra string columns are given as functions of the id."""
    rows = (
        {
            "doc_id": doc_id,
            "text": text,
            **{name: value_fn(doc_id) for name, value_fn in extra_columns.items()},
        }
        for doc_id, text in texts.items()
    )
    return local_table(
        spark,
        rows,
        table(doc_id=COUNT, text=TEXT, **dict.fromkeys(extra_columns, TEXT)),
    ).repartition(3)


def add_dirty_rows_and_columns(df, id_col="doc_id"):
    """Duplicate every row, append a third copy with a null id, and add columns that collide with the operators' own."""
    null_id_df = df.withColumn(id_col, df[id_col] + None)
    return (
        df.union(df)
        .union(null_id_df)
        .selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def collect_by_id(df, *columns):
    """Collect ``columns`` (default: all but the first) into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: tuple(row[name] for name in columns) if columns else tuple(row[1:])
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
