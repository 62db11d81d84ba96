"""Encode and decode a column of texts with a SentencePiece model; see `transducer` for the method."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.batches import make_slice_udf, make_row_udf
from cardvigil.llm.columns import quoted_col, sanitized_text_col, with_struct_fields
from cardvigil.llm.piece_model import parse_model
from cardvigil.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece tokenizer. The model bytes are serialized with each task and compiled once per task.

    Encoding and decoding return one row per input row, regardless of the other columns, and require no shuffle.
    """

    model: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Tokenizer:
        """Load and validate a model file. Defaults to `DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        model_bytes = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        parse_model(model_bytes)
        return cls(model_bytes)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(parse_model(self.model))

    def encode(
        self, documents: DataFrame, text: str = "text", verify: bool = False
    ) -> DataFrame:
        """Tokenize the full text, adding or replacing ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

        With ``verify``, also add ``round_trip``, which is true if the ids decode back to the original text.
        It is false if normalization changes the text, or if the text contains the model's whitespace marker.
        """

        def encode_text(value: str) -> tuple:
            ids = self._transducer.encode(value)
            return (
                (ids, len(ids), self._transducer.decode(ids) == value)
                if verify
                else (ids, len(ids))
            )

        fields = (
            "token_ids: array<int>, n_tokens: bigint" + ", round_trip: boolean" * verify
        )
        return with_struct_fields(
            documents,
            make_row_udf(encode_text, f"struct<{fields}>")(sanitized_text_col(text)),
        )

    def decode(
        self, df: DataFrame, ids: str = "token_ids", text: str = "text"
    ) -> DataFrame:
        """Decode token ids, adding or replacing ``text``. Null arrays are treated as empty, and null ids as unknown."""

        def decode_batch(batch: pa.ListArray) -> Iterator[str]:
            return (
                self._transducer.decode(row.values.fill_null(-1).to_numpy())
                for row in batch
            )

        return df.withColumn(
            text,
            make_slice_udf(decode_batch, "string")(
                F.coalesce(quoted_col(ids), F.array())
            ),
        )
