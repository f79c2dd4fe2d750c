"""Exact token counts, computed map-side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridpanel.llm.common.arrays import lengths_to_offsets
from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import make_text_udf
from gridpanel.llm.pretokens import TokenCacheConfig, broadcast_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    lookup: TokenCacheConfig = TokenCacheConfig(),
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, using a ``tokenizers`` JSON file.

    No special tokens are added and nothing is truncated or padded; a special token's literal string
    in the text counts as that token. The broadcast lookup table stores only a hash and a length for
    each frequent pre-token.

    Null or empty text has zero tokens. All rows are preserved, including duplicates and rows with
    nulls, as are all columns except an existing ``n_tokens``. Empty input yields empty output.
    """
    encoder = broadcast_encoder(
        docs, text_column, tokenizer_path, lookup, keep_ids=False
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoded = encoder.value.encode(texts)
        return pa.array(
            np.diff(lengths_to_offsets(encoded.token_counts)[encoded.first_of_text])
        )

    return docs.withColumn(
        "n_tokens",
        make_text_udf(count_batch_tokens, "long")(sanitise_text(text_column)),
    )
