"""Synthetic documents for tests."""

import os
import random

from cardiosift.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for tokenization, normalization and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's WE'RE they'll 'd x's !'s '",
    "a\x00b \x1c\x1f \x85 no\xa0break wide line​zero",
    "é ́ Å Å İstanbul ΟΔΟΣ ẞ ǅ ﬁ Привет, МИР",
    "日本語のテキスト 한국어 مرحبا हिन्दी 🙂👨‍👩‍👧 ½ ² ٣ Ⅻ 3.14",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext| <<|endoftext|>>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "la la la la la la #*$%&|<> </w> a</w>",
    "a" * 3001 + " " + "ab" * 700 + "!" * 999,
]
LONG_TEXT = " ".join(f"w{i % 70_001}x" for i in range(400_000))

# All names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "results",
        "Results_",
        "row",
        "rare",
        "carried",
        "place",
        "id",
        "digest",
        "label",
        "draw",
        "document",
        "count",
    ),
    *(
        "n_tokens",
        "N_BYTES",
        "kept",
        "score",
        "ids",
        "redacted",
        "rate",
        "copies",
        "source_key",
        "a.b `c`",
    ),
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    rng, words, syllables=("ta", "ne", "ri", "mo", "ku", "sa", "le", "vin", "dor", "pe")
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_texts(count, words=80, seed=0):
    rng = random.Random(seed)
    return [generate_text(rng, words) for _ in range(count)]


def documents(spark, texts, **columns):
    """Create a documents DataFrame with IDs starting at 0. Override any other column by passing a list of values."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        | {name: values[i] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def labels(spark, name, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, name: value} for doc_id, value in pairs],
        f"doc_id long, {name} int",
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'own' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES),
    )
