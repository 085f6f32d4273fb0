"""Per-document token counting."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallyboard.llm import frames
from tallyboard.llm.bpe import TokenizerFile
from tallyboard.llm.frames import ColumnBatch


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, using a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token.
    Null and empty texts have zero tokens. This does not trigger a shuffle.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> ColumnBatch:
        return {"n_tokens": tokenizer_broadcast.value.encoder.count(batch["text"])}

    inputs = {"text": frames.valid_text(text_column)}
    return frames.with_computed_columns(
        documents, inputs, count_batch_tokens, "n_tokens long"
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    return spark.sparkContext.broadcast(TokenizerFile(path.read_text(encoding="utf-8")))
