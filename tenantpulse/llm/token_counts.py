"""Token counts of whole texts for a SentencePiece model.

Most of a text is common words, and a common word is one token. Which strings of
the vocabulary encode alone as one token is found out once, before any text is
read. Words of a text that are among them count one each; only the rest goes
through the model's merges, each different word of a batch once.

This needs tokens that never reach over the start of a word, that is over a
space that follows something else. ``load_counter`` checks the vocabulary for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tenantpulse.llm.common import slices
from tenantpulse.llm.spaced_words import spaced_words
from tenantpulse.session import ship_package
from tenantpulse.sources.tables import read_table

TOKEN_LIMIT = 4096
SPACE = "▁"


class TokenCounter:
    """Counts tokens with a SentencePiece model and its whole-token words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        known = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                 if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any(SPACE in piece.lstrip(SPACE) for piece in known):
            raise ValueError(f"{path} has tokens that reach over the start of a word")
        words = [piece.replace(SPACE, " ") for piece in known if piece.startswith(SPACE)]
        self.whole = {word for word, ids in zip(words, self._encode(words)) if len(ids) == 1}

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of words with their leading space. The model puts a space
        before each text by itself; a lone space is merged with nothing."""
        alone = [self.model.piece_to_id(SPACE)]
        ids = self.model.encode([word[1:] for word in words], num_threads=1, add_bos=False, add_eos=False)
        return [found or alone for found in ids]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        counts, rest = [], []
        for text in texts:
            single, merged = 0, []
            for words in spaced_words(text.replace(SPACE, " ")) if text else ():
                others = [word for word in words if word not in self.whole]
                single += len(words) - len(others)
                merged += others
            counts.append(single)
            rest.append(merged)
        different = list({word for merged in rest for word in merged})
        sizes = dict(zip(different, map(len, self._encode(different))))
        return [single + sum(map(sizes.__getitem__, merged)) for single, merged in zip(counts, rest)]


@lru_cache(maxsize=1)
def load_counter(path: str) -> TokenCounter:
    """The worker's counter for a model file, loaded once."""
    return TokenCounter(path)


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for batch in slices(batches, "text"):
            counts = counter.count(batch.column("text").to_pylist())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch.column(name) for name in kept), pa.array(counts, pa.int64())],
                                  names=[*kept, "n_tokens"])

    return run


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(spark: SparkSession, docs: DataFrame, model_path: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row
    of ``docs``, which needs ``doc_id`` and ``text``.

    Begin and end tokens are not counted; the strings of special tokens inside a
    text are ordinary text. A null or empty text has no tokens. Rows are counted
    one by one, so repeated rows and null ids are kept, other columns are ignored
    and an empty table gives an empty one. A worker holds about 8 MB of texts and
    their words at a time; one longer text is held alone, with its words.
    """
    ship_package(spark)
    sized = docs.selectExpr("doc_id", "text", "coalesce(octet_length(text), 0) AS n_bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(_counted(model_path or default_model()),
                            f"doc_id {kind}, n_bytes int, n_tokens long").selectExpr(
        "doc_id", "CAST(n_bytes AS BIGINT) AS n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in tokens, and which exceed one training sequence."""
    return count_tokens(spark, read_table(spark, data_dir, "documents"))
