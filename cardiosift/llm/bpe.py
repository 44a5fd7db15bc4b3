"""BPE encoding and decoding of documents with a compiled DFA, matching the output of the `tokenizers` library.

Each operator runs in a single pass without a shuffle. The DFA is compiled once and broadcast.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardiosift.llm.automaton import TokenAutomaton
from cardiosift.llm.pretokens import EncodingCache, TokenizerFile
from cardiosift.llm.ragged import Ragged
from cardiosift.llm.tasks import share, sanitized_text, with_arrow_columns


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str, also_decode: bool = False
) -> DataFrame:
    """Tokenize each text into `ids`. With `also_decode`, add `decoded` in the same pass, as `decode_ids` would.

    No special tokens are added, but any that appear in the text are encoded as special tokens. No truncation
    or padding is applied. Null and empty texts produce an empty array.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    tokenizer_broadcast = share(
        docs_df.sparkSession,
        (tokenizer_file, TokenAutomaton(tokenizer_file.definition)),
    )
    cache = EncodingCache()

    def encode_batch(texts: pa.Array) -> dict:
        tokenizer, automaton = tokenizer_broadcast.value
        ids = cache.encode(tokenizer.split(texts), automaton.encode)
        return {
            "ids": ids.to_arrow(),
            "decoded": automaton.decode(ids) if also_decode else None,
        }

    schema = "ids array<int>, decoded string" if also_decode else "ids array<int>"
    return with_arrow_columns(docs_df, encode_batch, schema, sanitized_text())


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, including special tokens.

    If the tokenizer file has no decoder, the vocabulary strings are joined with spaces. Null and unknown
    ids are skipped, and a null or empty array decodes to an empty string.
    """
    automaton_broadcast = share(
        encoded_df.sparkSession,
        TokenAutomaton(TokenizerFile(tokenizer_path).definition),
    )

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": automaton_broadcast.value.decode(Ragged.of_lists(ids))}

    return with_arrow_columns(encoded_df, decode_batch, "decoded string", col("ids"))
