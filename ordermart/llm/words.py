"""Convert the words and word n-grams of UTF-8 text to arrays of 64-bit hashes.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have he his if in is it its not of on or our she
    that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nach
    nicht oder sich sie sind und von war wie wird zu zum zur
    au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas pour que qui se sont
    sur un une vous
    al como con del el este las lo los más no para pero por su sus una y
    """.split())

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def split_into_chunks(text: bytes, chunk_size: int = 1 << 20) -> Iterator[bytes]:
    """Split text at word boundaries into chunks of about ``chunk_size`` bytes. Always yields at least one chunk."""
    start = 0
    while boundary := _SPACE.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """Return one hash per word, after lowercasing ASCII letters."""
    word_lists = (chunk.lower().split() for chunk in split_into_chunks(text))
    return np.concatenate(
        [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            for words in word_lists
        ]
    )


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` word hashes."""
    num_ngrams = max(len(hashed_words) - n + 1, 0)
    hashes = hashed_words[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        hashes += hashed_words[offset : offset + num_ngrams]
    return hashes


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for 64-bit hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text.

    Text with fewer than ``shingle_size`` words produces a single shingle, or none if it has no words.
    """
    hashed_words = word_hashes(text)
    return distinct_sorted(
        ngram_hashes(hashed_words, min(shingle_size, len(hashed_words)) or 1).view(
            np.int64
        )
    )
