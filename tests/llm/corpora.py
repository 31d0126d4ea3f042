"""Small test corpora. All text, including insults and benchmark items, is synthetic."""

from functools import cached_property
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import SampleDataset, make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "north": "ka ri sto vel mun ak tir sko".split(),
    "south": "ção lé bué ña gio pê qui zé".split(),
    "east": "жа ли про вет ми сно да ю".split(),
}
INSULTS = ["blockhead", "nitwit", "dunderpate", "halfwit"]
# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "words start length fingerprint score tile name count line_no lines document row order label cluster lost node "
    "part id vector windows lot payload original size digest kept failed filter"
).split()


def generate_words(rng: Random, count: int, language: str = "north") -> list[str]:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]
    return [word + "." * (rng.random() < 0.1) for word in words]


def documents(spark, texts) -> DataFrame:
    """Build a multi-partition DataFrame from texts (IDs from 0) or (ID, text) pairs, with conflicting extra columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_corpus(folder: Path, **tables: list) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def write_edge_case_corpus(folder: Path) -> Path:
    """Write null, blank, duplicate, near-duplicate, periodic and very long texts, plus benchmark items of varied length."""
    rng = Random(7)
    items = [" ".join(generate_words(rng, count)) for count in (3, 7, 9, 10, 11, 30)]
    items += [None, "", "?!", "Ünique", "la " * 14, "a b " * 9, items[-1]]
    passage = " ".join(generate_words(rng, 60))
    base_words = generate_words(rng, 400)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "x",
        "X",
        "1 2 3",
        "\0a\x1cb\x7fc\xa0d e",
        "<|endoftext|> a  <|endoftext|>",
    ]
    texts += [
        "la " * 70,
        "la " * 9,
        "A, b! " * 40,
        "ünique Ünique.ÜNIQUE",
        "K İ ΑΣ 😀 漢字",
        "it's  'll \n\n a\r\n",
    ]
    texts += [
        " ".join(generate_words(rng, 12_000)) + f" {passage}",
        "y" * 30_000,
        f"{passage}\n{passage}\v{passage}",
    ]
    texts += [" ".join(base_words)] * 4 + [
        " ".join(base_words[:pos] + base_words[pos + 1 :]) for pos in range(0, 400, 40)
    ]
    texts += [
        f"{' '.join(generate_words(rng, 5))} {item.upper()}--{passage}"
        for item in items
        if item
    ] + items
    texts += [
        " ".join(items[5].split()[start : start + size])
        for start in range(0, 20, 3)
        for size in (9, 10, 13)
    ]
    languages = ["north"] * len(texts) + list(SYLLABLES) * 25
    texts += [
        " ".join(generate_words(rng, 50, language))
        for language in languages[len(texts) :]
    ]
    toxic_indices = range(len(texts) - 60, len(texts), 4)
    for i in toxic_indices:
        texts[i] += f" {rng.choice(INSULTS)} ka {rng.choice(INSULTS)}"

    ids = [-(2**62), 2**62, *rng.sample(range(-50, 1000), len(texts) - 2)]
    rows = [
        (
            doc_id,
            text,
            language if i % 11 else None,
            rng.choice(["a", "a", "b", "c", None]),
            None,
        )
        for i, (doc_id, text, language) in enumerate(
            zip(ids, texts, languages, strict=True)
        )
    ]
    labels = [
        (
            doc_id,
            None if i % 13 == 0 else int(len(text or "") > 100),
            int(i in toxic_indices),
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    rng.shuffle(rows)
    benchmark = list(enumerate(items, 5))
    pages = [
        (doc_id, source and f"https://{source}.example/{doc_id}", text)
        for doc_id, text, _, source, _ in rows
    ]
    other_tables = {
        "benchmark": benchmark,
        "pages": pages,
        "embeddings": make_edge_case_embeddings(rng),
    }
    return write_corpus(
        folder, documents=rows, labels=[*labels, (5000, 1, None)], **other_tables
    )


def make_edge_case_embeddings(rng: Random) -> list[tuple]:
    """Generate embeddings with ties, duplicates, label skew (half share one label) and every kind of invalid row."""
    vectors = [
        [rng.choice([-0.5, -0.001, 0.0, 0.25, 1.0]) for _ in range(4)]
        for _ in range(300)
    ]
    vectors += [
        None,
        [0.0] * 4,
        *([0.5, invalid, 0.5, 0.5] for invalid in (None, nan, inf, -inf)),
    ] * 4
    labels = rng.choices([0, 1, 2, 3, None], [10, 4, 4, 1, 1], k=len(vectors))
    return [
        (20 * (i - 50), *row) for i, row in enumerate(zip(vectors, labels, strict=True))
    ]


class Corpus(SampleDataset):
    """A Parquet test dataset of documents, labels and benchmark items."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        for name in SCHEMAS:
            self.database.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                name
            )

    def column(self, name: str, table: str = "documents") -> dict:
        return dict(
            self.database.sql(
                f"SELECT doc_id, {name} FROM {table} ORDER BY doc_id"
            ).fetchall()
        )

    @cached_property
    def texts(self) -> dict[int, str | None]:
        return self.column("text")
