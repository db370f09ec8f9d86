"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "bytes",
        "start",
        "anchor",
        "bucket",
        "Removed",
        "fingerprint",
        "root",
        "node",
        "measured",
    ),
    *(
        "n_words",
        "kept",
        "score",
        "verdict",
        "toxic",
        "n_tokens",
        "secrets",
        "size",
        "rank",
        "stratum",
        "copies",
    ),
    *(
        "hash",
        "slot",
        "shard",
        "piece",
        "length",
        "ids",
        "count",
        "odd.name",
        "back`tick",
    ),
)


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate lines of random pseudo-words in which repeated phrases are very unlikely."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or ün dé pa zi Qu ne".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


EDGE_CASE_ROWS = [
    (0, None, "a"),
    (1, "", "a"),
    (2, " \t\n\x0b\x0c\r", None),
    (3, "one", "b"),
    (4, "Two WORDS", "b"),
    (
        5,
        "nul\x00 é 漢字 😀 İ ΟΔΟΣ no break\x1c\x85 é it's 3.14... <|endoftext|> <|ENDOFTEXT|>.",
        "ü",
    ),
    (6, generate_text(80, 1), "a"),
    (6, generate_text(80, 1), "a"),
    (7, generate_text(80, 1), None),
    (8, generate_text(70, 2), "b"),
    (8, generate_text(90, 3), "c"),
    (None, generate_text(60, 4), "c"),
    (None, None, None),
    (-9, generate_text(40_000, 5), "a"),
    (10, "x" * 70_000, "c"),
    (2**62, "ho ho ho ho ho\nho ho ho ho ho\n\n\n# | <b>", "B"),
]


def documents(spark, rows, clashing: bool = False):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS`` if ``clashing``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents table in ``data_dir`` as ``(doc_id, text, source)`` tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
            )
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df, *columns: str) -> Counter:
    """Count the occurrences of each row tuple over the given columns, or over all columns by default."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_extra_columns_preserved(df, *output_columns: str) -> None:
    """Assert that column names are unique and that conflicting columns not in ``output_columns`` are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    row = df.first()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    )
