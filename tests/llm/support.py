"""Small synthetic corpora and pure-Python reference implementations of the operators' shared text functions."""

import random
import re
import string

import duckdb
import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts that are null, empty or blank, or contain unusual whitespace and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Élan ÉLAN x\u0085y \x1c \x00 😀 naïve\n\n",
    "  it's <|endoftext|> 12,5%   we'LL\t\tgo <|endoftext|><|endoftext|>\r\n ",
    "x" * 5000 + " " * 5000 + "y",
]
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "_id",
    "_result",
    "_fields",
    "n_words",
    "kept",
    "score",
    "count",
    "a.b",
)


def split_words(text, pattern=r"[^ \t-\r]+"):
    return re.findall(pattern, text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_text(seed, n_words):
    """Generate sentences of random words. Different seeds are unlikely to share word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 11))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def with_edge_case_rows(texts):
    """Build ``(doc_id, text)`` rows, appending edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS`` with a sentinel value."""
    ids, texts = zip(*rows) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(["theirs"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def assert_rows(result, columns, expected):
    """Assert that the rows match in any order and that conflicting columns not replaced by outputs are unchanged."""
    table = result.toArrow()
    actual = zip(*(table[name].to_pylist() for name in columns.split()))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for name in set(CONFLICTING_COLUMNS) & set(table.column_names):
        assert table[name].type != pa.string() or set(table[name].to_pylist()) <= {
            "theirs"
        }


def run_corpus_sql(corpus_dir, sql, **overrides):
    """Run DuckDB SQL over the tables in ``corpus_dir``, substituting any tables passed in ``overrides``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in ("documents", "benchmark", "labels"):
            if table_name in overrides:
                connection.register(table_name, overrides[table_name])
            else:
                connection.read_parquet(
                    f"{corpus_dir}/{table_name}.parquet"
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()
