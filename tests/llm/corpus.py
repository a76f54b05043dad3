"""Small test corpora. All texts, languages and personal data are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Synthetic languages. The first two share an alphabet and some syllables.
SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo an".split(),
    "bb": "ka bré zo gül pi eau nid an".split(),
    "cc": "да ми жо ст ра ни ко".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "42",
        "!?",
        "a",
        "A",
        "\0",
        "😀  　",
        "İẞ ΣΑΣ é",
        "it's  <|endoftext|>'re\n\n",
    ),
    *("x" * 50_000, "7" * 50_000, " " * 50_000, "word " * 40_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    found row key entry head slot bucket owner number shard count score kept spans ids length offset piece start
    component component_id keep_id n_shingles held_out point first_id copies statistics masked a.b
""".split()


def words(rng, num_words, language="aa"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(rng, num_words, language="aa"):
    punctuated = (
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"])
        for word in words(rng, num_words, language)
    )
    return "".join(punctuated).capitalize().strip()


def table(name, rows):
    """Build an Arrow table from tuples, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def documents(spark, rows):
    return spark.createDataFrame(table("documents", rows))


def numbered(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def edge_case_rows():
    """Return labelled documents, then edge-case texts, a duplicate row, an ID with two texts and rows with null IDs."""
    rng = Random(0)
    rows = [
        (n, generate_text(rng, 40, language), language)
        for n, language in enumerate(list(SYLLABLES) * 8)
    ]
    rows += [
        (100 + n, text, "aa" if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[0],
        (1, generate_text(rng, 30), "aa"),
        (None, generate_text(rng, 30), "aa"),
        (None, None, None),
    ]


def write_tables(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
