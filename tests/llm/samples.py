"""Small synthetic corpora for the tests."""

import random
import zlib

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDITS_SCHEMA = "doc_id long, turn int, start long, n_deleted long, inserted string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école Straße İ K",
    "no\u00a0break\u2003em\x1cseparator\x85next \x00 nul",
    "🙂 𝔸 漢字 " * 5,
    "x" * 70_000,
    "again " * 3_000,
    "\n\nline one\nline one\r\nline one\n \n \n",
]


def generate_prose(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate sentences of random words whose frequencies follow a Zipf distribution."""
    vocabulary_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=vocabulary_rng.randint(2, 8)))
        for _ in range(400)
    ]
    rng = random.Random(seed)
    words = rng.choices(vocabulary, [1 / rank for rank in range(1, 401)], k=n_words)
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame with three partitions. IDs default to a sequence starting at zero."""
    ids = range(len(texts)) if ids is None else ids
    records = zip(
        ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        strict=True,
    )
    rows = [(*row, None if row[1] is None else len(row[1])) for row in records]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with output and intermediate columns."""
    internal_names = ("_text", "_key", "_lane", "doc", "row", "count", "a.b")
    return df.selectExpr(
        "*", *[f"'clash' AS `{name}`" for name in (*internal_names, *names)]
    )


def load_sample_texts(spark, data_dir):
    """Return the document texts in ``data_dir``, keyed by document ID."""
    return {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }


def lower_ascii(text):
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").encode().lower().decode()


def assign_fold(doc_id, n_folds):
    """Return the fold for a document ID, based on its CRC32 hash."""
    return zlib.crc32(str(doc_id).encode()) % n_folds
