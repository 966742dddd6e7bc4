"""Token counts of whole texts, by a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.transducer import TokenizerTables, TokenTransducer, read_tokenizer

TOKENIZER = "byte_bpe_50k.json"
_compiled: dict[int, TokenTransducer] = {}


def _transducer(tables_of: TokenizerTables) -> TokenTransducer:
    """The transducer of this worker process. It outlives a task, so its states are compiled once."""
    key = hash(tables_of)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenTransducer(tables_of)
    return _compiled[key]


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` by the byte-level BPE file ``tokenizer``, as its library counts them without added
    tokens: a special token written out in a text is one token. A null text has none."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer))  # a few MB, whatever the input

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(shared.value)
        for texts in batches:
            yield pd.Series(transducer.count(texts.fillna("").tolist()))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, context: int = 512) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it has more tokens than a model's ``context`` takes.

    Returns one row per row of ``docs``, repeated rows and rows without a doc_id included; other columns are not read. A null
    text counts as empty: 0 bytes, 0 tokens.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(docs.sparkSession, text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def documents_with_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the stored documents. The tokenizer file is looked for in TOKENIZER_DIR unless given."""
    return count_tokens(tables.read(spark, data_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
