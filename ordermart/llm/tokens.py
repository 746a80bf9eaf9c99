"""Tokenize documents and split their token IDs into pieces of bounded length."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermart.llm.columns import document_id, text_bytes
from ordermart.llm.tasks import map_rows
from ordermart.llm.words import split_into_chunks

ID_BYTES = 4

# Limits for each Python worker's token cache: entry count (about 140 bytes each) and word length in bytes.
MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 40

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    ids = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids
    return struct.pack(f"<{len(ids)}I", *ids)


def _letter_symbols(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their preprocessed form, or return an empty dict if per-letter translation is unsafe."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        or tokenizer.pre_tokenizer is None
        or any(t.content.isalpha() for t in added_tokens)
    ):
        return {}

    def preprocess(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    symbols = {ord(letter): "".join(preprocess(letter)) for letter in _LATIN_LETTERS}
    return (
        symbols
        if preprocess(_LATIN_LETTERS) == [_LATIN_LETTERS.translate(symbols)]
        else {}
    )


class _WordTokenCache(dict):
    """Lazy cache of token IDs per word. Entries are never evicted, since frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self.tokenizer = tokenizer
        self.capacity = capacity
        self.model = tokenizer.model
        self.symbols = _letter_symbols(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.symbols and not text.strip(_LATIN_LETTERS):
            # Fast path: words of only Latin letters can skip normalization and pre-tokenization, the main costs.
            tokens = self.model.tokenize(text.translate(self.symbols))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = _encode(self.tokenizer, word)
        if len(self) < self.capacity and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_piece_tokens: int,
    by_word: bool = False,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenized in full, without special tokens, and ``eos_token_id`` is appended. Only documents
    longer than ``max_piece_tokens`` are split, into pieces of that length plus a remainder.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library and is read on the driver. Set ``by_word``
    if the tokenizer drops whitespace and never merges across words. Each worker then caches the token IDs of up
    to ``remembered_words`` words, which produces the same output several times faster.

    Null or empty text yields only ``eos_token_id``. Null and duplicate document IDs are preserved, and each
    duplicate row produces its own pieces. Other columns are ignored, and empty input returns no rows.
    """
    # Workers retain broadcast values across tasks, so the tokenizer and word cache stored here are reused.
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "words" not in broadcast.value:
            broadcast.value["words"] = _WordTokenCache(
                _load(broadcast.value["definition"]), remembered_words
            )
        cache = broadcast.value["words"]
        eos = struct.pack("<I", eos_token_id)
        piece_bytes = max_piece_tokens * ID_BYTES
        for doc_id, text in rows:
            if by_word:
                parts = [
                    b"".join(map(cache.__getitem__, chunk.split()))
                    for chunk in split_into_chunks(text)
                ]
            else:
                parts = [_encode(cache.tokenizer, text)]
            ids = b"".join([*parts, eos])
            for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                piece_ids = ids[start : start + piece_bytes]
                yield doc_id, piece_index, start // ID_BYTES, len(
                    piece_ids
                ) // ID_BYTES, piece_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        docs_df.select(document_id(), text_bytes()), tokenize_partition, schema
    )


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
