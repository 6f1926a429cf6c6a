"""Token counting for budgets expressed in model-specific tokens."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import make_text_udf, text_or_empty


def word_count() -> Column:
    """Count the words in the `text` column, as a proxy for tokens when no tokenizer has been chosen."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def token_count(tokenizer_path: str) -> Column:
    """Count the tokens in the `text` column using a Hugging Face `tokenizers` file. Null text counts as 0.

    The file is read on the driver and shipped with the UDF. Special tokens in the input are treated as plain text.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(texts: pa.Array) -> pa.Array:
        tokenizer.encode_special_tokens = True
        return pa.array(
            [
                len(tokenizer.encode(text, add_special_tokens=False))
                for text in texts.to_pylist()
            ],
            "int64",
        )

    return make_text_udf(count_tokens, "long")(text_or_empty())
