"""Small test corpora. All texts, labels and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def make_near_duplicate(text, seed, num_edits=1):
    """Return a near duplicate of the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def edge_case_benchmark_items():
    texts = [
        generate_text("long item", 30),
        "Short, item!",
        "solo",
        "",
        None,
        "?!",
        generate_text("long item", 12),
        "ÉTÉ chaud",
    ]
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in zip((9, 10, 2, 3, 4, 5, 100, 7), texts)
    ]
    return [
        *items,
        items[0],
        {"item_id": 9, "text": "second text"},
        {"item_id": None, "text": "nameless item"},
    ]


def edge_case_documents():
    """Return documents with unique IDs covering null, empty and long texts, unusual characters, duplicates and ties."""
    passage = generate_text("passage", 60)
    long_text = generate_text("very long", 60_000)
    reformatted_item = generate_text("long item", 30).title().replace(" ", ", ")
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r ",
            "solo",
            "SOLO",
            "one two three",
            "One  Two\nthree",
            "a b c d e",
        ),
        *(
            passage,
            passage,
            passage.upper(),
            make_near_duplicate(passage, 1),
            f"{generate_text(1, 20)}\n{passage}\n\n{generate_text(2, 20)} ",
        ),
        *(
            f"{passage} {passage}",
            long_text,
            make_near_duplicate(long_text, 2, 50),
            "x" * 100_000,
            "ha " * 5_000,
            "ha " * 13,
        ),
        "no\u00a0break\u2003em\u0085next\x1cfile\x00nul \U0001f600 漢字 e\u0301 İstanbul ÉTÉ Chaud été chaud",
        "same line\nsame line\r\nsame line\n \n \nother #*$%&|<> line\nsame line",
        f"{generate_text(3, 15)} {reformatted_item} {generate_text(4, 15)} short... ITEM nameless item",
        '\U0001f511 PassWord = "hunter22" api_key:abc token=token=abcdefgh AKIA'
        + "A1" * 8
        + " "
        + "0f" * 12,
        "it's <|endoftext|>  they'll<|endoftext|><|endoftext|> 'S  12½ \u0378 second text\n\n",
        *(generate_text(seed, 40) for seed in range(10, 30)),
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(0).sample(range(-50, 500), len(texts) - 2),
    ]
    langs = ("en", None, "de")
    sources = ("web", "Web", None, "é", "\U0001f600", "～", "")
    return [
        make_document(doc_id, text, langs[i % 3], sources[i % 7])
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]


def edge_case_labels():
    values = (0, 1, 1, None)
    labels = [
        {"doc_id": row["doc_id"], "quality": values[i % 4], "toxic": values[i // 2 % 4]}
        for i, row in enumerate(edge_case_documents())
    ]
    unmatched_labels = [
        {"doc_id": None, "quality": 1, "toxic": 1},
        {"doc_id": 10**9, "quality": 7, "toxic": 0},
    ]
    return [*labels, *labels[:5], *unmatched_labels]


def write_corpus(data_dir, documents, labels=(), items=(), extra_columns=()):
    """Write the corpus and return its path. Each of ``extra_columns`` is added to documents with its name as value."""
    table = pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, Path(data_dir, "documents.parquet"))
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA),
        Path(data_dir, "labels.parquet"),
    )
    pq.write_table(
        pa.Table.from_pylist(list(items), BENCHMARK_SCHEMA),
        Path(data_dir, "benchmark.parquet"),
    )
    return str(data_dir)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def index_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
