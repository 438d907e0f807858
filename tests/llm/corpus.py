"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from playledger.sources.tables import create_local_dataframe

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = (
    "The harbour was quiet when the first boats came in, and the market had not yet opened. "
    "A woman in a green coat counted crates of fish while her brother argued about the price of "
    "ice. Further up the hill, children walked to school past bakeries, workshops and a small "
    "library that had survived two floods. Nobody expected the storm that arrived after lunch, "
    "although several older sailors later claimed to have smelled it coming."
)


def generate_words(count, seed, stock=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(stock)}" for _ in range(count)]


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def make_documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_DDL)


LONG_TEXT = "\n".join(" ".join(generate_words(2000, seed)) for seed in range(200))

# Nulls in every column, empty, blank and very long texts, ties, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, PROSE, "en", "web", 1),
    (1, PROSE, "en", "web", 1),
    (2, PROSE, None, None, None),
    (3, None, "en", "web", None),
    (4, "", "en", "books", 0),
    (5, " \t\n\r\x0b\x0c ", "de", "books", 7),
    (6, LONG_TEXT, "en", "books", 1),
    (None, "a row that has no id at all", "en", "web", 27),
    (7, "one of two texts under this id", "en", "web", 30),
    (7, "Ünï códe \U0001f600 İ\x00 é <|endoftext|> it's", "fr", "", 1),
    (None, None, None, None, None),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    owner key label tile doc version line lines digest removal node component component_id
    surplus_id identity pattern size draw copy piece length ids sequence_id offset n_words script
    Reason kept secrets licenses language confidence votes logs prior place n_near_removed a.b`c
    n cell root removed spans start anchor vector whitened
""".split()


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_DDL)
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in collect_records(df)}


def stored(folder, table):
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def connect_duckdb(folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return connection


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
