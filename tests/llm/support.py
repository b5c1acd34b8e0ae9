"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

SYLLABLES = {
    "north": "th st ing er wh ea nd ly the and of".split(),
    "south": "ción os as ll ñ que do mente el la de".split(),
    "east": "ст ов ни пр ко ый на ет".split(),
}

# Names that collide with the operators' internal temporary columns.
COLLIDING_COLUMNS = (
    "_key",
    "_KEY_",
    "_found",
    "_salt",
    "_rows",
    "_kept",
    "_copies",
    "_verdict",
    "node",
    "size",
    "odd.name",
)

edge_case_texts = st.lists(
    st.sampled_from(
        [
            *"abAB1 \n\t\r\x0b\x1c\x85\xa0'.#é漢😀　",
            "  ",
            "'s",
            "'ll",
            "'re",
            " a b c",
            "<|endoftext|>",
        ]
    ),
    max_size=60,
).map("".join)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def random_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_documents() -> list[dict]:
    """Return documents with nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_doc = document(-6, random_text(rng, 40))
    return [
        document(-1, None, None, None),
        document(-2, ""),
        document(-3, " \t\r\n\x0b\x0c\n"),
        document(-4, "\n".join(random_text(rng, 10) for _ in range(3000))),
        document(-5, "z" * 100_000),
        duplicate_doc,
        duplicate_doc,
        document(-7, random_text(rng, 30)),
        document(-7, random_text(rng, 30, "south"), "south"),
        document(None, random_text(rng, 25), source=None),
        document(None, random_text(rng, 25, "east"), None),
        document(-(2**63), "😀 漢字\x00 \xa0 ÀB"),
        document(2**63 - 1, "12 + 34"),
    ]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_colliding_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
    )


def create_pages_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_colliding_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, PAGE_SCHEMA))
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS}
        | {"tags": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def write_corpus(data_dir: Path, documents: list[dict], pages: list[dict] = ()) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(pages), PAGE_SCHEMA), data_dir / "pages.parquet"
    )
    return str(data_dir)


def to_multiset(rows: list[dict], *cols: str) -> list[str]:
    """Return the given columns of each row as sorted strings, for order-insensitive comparison."""
    return sorted(repr([row[name] for name in cols]) for row in rows)


def components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def min_doc_ids_by_component(rows: list[dict], roots: list[int]) -> list[int | None]:
    """Return the smallest ``doc_id`` in each row's connected component."""
    min_ids = {}
    for row, root in zip(rows, roots):
        if row["doc_id"] is not None:
            min_ids[root] = min(row["doc_id"], min_ids.get(root, row["doc_id"]))
    return [min_ids.get(root) for root in roots]
