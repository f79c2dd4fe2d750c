import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridpanel.llm import pretokens, queries
from gridpanel.llm.common.arrays import lengths_to_offsets
from gridpanel.llm.pretokens import (
    SIMPLE_SCRIPTS,
    TokenCacheConfig,
    PreTokenEncoder,
    broadcast_encoder,
)
from gridpanel.llm.token_counts import count_tokens
from gridpanel.operators.rows import create_local_df
from tests.helpers import bag
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    physical_plan,
    generate_text,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t.,'aZ9éΣ\u0301\u00a0\x1f", "'s", "the", "<|endoftext|>"])
    | st.characters(codec="utf-8")
).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(queries.resolve_tokenizer_path(name))


@cache
def encoder_with_tiny_cache(name):
    return PreTokenEncoder(
        Path(queries.resolve_tokenizer_path(name)).read_text("utf-8"), 16, keep_ids=True
    )


def reference_token_ids(name, texts):
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def actual_token_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    offsets = lengths_to_offsets(encoded.token_counts)[encoded.first_of_text]
    return [ids.tolist() for ids in np.split(encoded.ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokenization_preserves_token_ids(vocabulary, texts):
    assert actual_token_ids(
        encoder_with_tiny_cache(vocabulary), texts
    ) == reference_token_ids(vocabulary, texts)


def test_simple_script_words_match_reference_tokenizer():
    letters = [chr(codepoint) for codepoint in SIMPLE_SCRIPTS]
    rng = random.Random(0)
    texts = [letter + rng.choice(letters) + letter for letter in letters * 5]
    encoder = encoder_with_tiny_cache(VOCABULARIES[0])
    assert actual_token_ids(encoder, texts) == reference_token_ids(
        VOCABULARIES[0], texts
    )


def test_unrecognized_tokenizer_falls_back_to_unsplit_texts():
    definition = json.loads(library(VOCABULARIES[0]).to_str())
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "x",
    }
    expected = Tokenizer.from_str(json.dumps(definition)).encode("a b c").ids
    assert actual_token_ids(
        PreTokenEncoder(json.dumps(definition), 16, True), ["a b c"]
    ) == [expected]


@pytest.mark.parametrize(
    ("vocabulary", "lookup"),
    [
        (VOCABULARIES[0], TokenCacheConfig(50, 5, 200)),
        (VOCABULARIES[1], TokenCacheConfig()),
    ],
)
def test_counts_tokens_in_edge_case_and_very_long_texts(spark, vocabulary, lookup):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 160_000),
        *EDGE_CASE_TEXTS,
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        queries.resolve_tokenizer_path(vocabulary),
        lookup=lookup,
    )
    assert column(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(vocabulary, texts))
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_pretoken_frequencies_are_counted_per_partition_and_summed(spark, monkeypatch):
    def split_single_text(data, offsets, split=pretokens._split_words):
        assert len(offsets) == 2, "the texts of several partitions met in one task"
        return split(data, offsets)

    monkeypatch.setattr(
        pretokens, "_cutting_rule", lambda definition: split_single_text
    )
    # Restore ``__init__`` on teardown: unpickling an encoder here replaces it with a copy
    # that retains the patched splitting rule.
    monkeypatch.setattr(PreTokenEncoder, "__init__", PreTokenEncoder.__init__)
    text_expr = "concat('all all all ', if(id < 3, 'most most ', ''), if(id < 2, 'some ', ''), id)"
    docs = spark.range(0, 4, 1, 4).selectExpr(f"{text_expr} as text")
    path = queries.resolve_tokenizer_path(VOCABULARIES[0])
    for size, words in [(2, "all most"), (10, "all most some")]:
        encoder = broadcast_encoder(
            docs, "text", path, TokenCacheConfig(size), keep_ids=True
        ).value
        assert encoder._ids.tolist() == reference_token_ids(VOCABULARIES[0], [words])[0]


def test_handles_duplicates_null_ids_invalid_utf8_and_column_name_collision(spark):
    path = queries.resolve_tokenizer_path(VOCABULARIES[0])
    rows = [(None, b"a b", "x"), (1, b"a", "x"), (1, b"a", None), (2, b"a \xff", "x")]
    docs = create_local_df(spark, rows, "doc_id long, raw binary, n_tokens string")
    docs = docs.selectExpr("doc_id", "string(raw) as text", "n_tokens")
    invalid_utf8_token_count = len(reference_token_ids(VOCABULARIES[0], ["a �"])[0])
    expected = [(None, 2), (1, 1), (1, 1), (2, invalid_utf8_token_count)]
    assert bag(count_tokens(docs, path).drop("text")) == bag(expected)
    assert count_tokens(docs.limit(0), path).collect() == []


def test_query_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    counts = map(len, reference_token_ids(VOCABULARIES[0], docs["text"]))
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for doc_id, text, count in zip(docs["doc_id"], docs["text"], counts)
    ]
    assert bag(queries.token_counts(spark, sample_dir)) == bag(expected)
