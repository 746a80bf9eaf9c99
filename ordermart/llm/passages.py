"""Split text into passages and encode each as a feature vector."""

import string

import numpy as np

from ordermart.llm.words import STOP_WORDS, ngram_hashes, split_into_chunks, word_hashes

# Character classes for frequency features. Two extra classes cover non-ASCII bytes and all remaining bytes.
_CHARACTER_CLASSES = (
    " ",
    "\t\n\x0b\x0c\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",:;",
    "!?",
    "\"'`",
    "()<>[]{}",
    "-_",
    "/\\|",
    "#$%&*+=@^~",
)
_NUM_WHITESPACE_CLASSES = 2
_NUM_CLASSES = len(_CHARACTER_CLASSES) + 2
_LENGTH_BOUNDS = np.array([1, 2, 3, 4, 6, 9, 14, 24])
_WORD_BINS = 64
_STOP_WORD_HASHES = np.sort(word_hashes(" ".join(STOP_WORDS).encode()))


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _NUM_CLASSES - 1, np.uint8)
    table[128:] = _NUM_CLASSES - 2
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


_CLASS_OF_BYTE = _build_byte_class_table()

# Character classes, word length bins, word hash buckets, four stop-word and repetition features, and passage length.
NUM_FEATURES = _NUM_CLASSES + len(_LENGTH_BOUNDS) + 1 + _WORD_BINS + 4 + 1


def encode_passages(text: bytes, passage_words: int) -> np.ndarray:
    """Return one row of `NUM_FEATURES` values in [0, 1] per passage of at most ``passage_words`` words.

    The passages cover the whole text; a text with no words yields one passage. Features are the square roots of
    the relative frequencies of character classes, word lengths, word hash buckets, stop words, consecutive
    duplicate words, words repeated within the passage, and trigrams repeated in the surrounding text.
    """
    return np.concatenate(
        [_extract_features(chunk, passage_words) for chunk in split_into_chunks(text)]
    )


def _extract_features(text: bytes, passage_words: int) -> np.ndarray:
    hashes = word_hashes(text)
    if not len(hashes):
        return np.zeros((1, NUM_FEATURES), np.float32)
    byte_classes = _CLASS_OF_BYTE[np.frombuffer(text, np.uint8)]
    in_word = np.concatenate(
        [[False], byte_classes >= _NUM_WHITESPACE_CLASSES, [False]]
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T

    num_passages = -(-len(hashes) // passage_words)
    passage_ids = np.arange(len(hashes)) * num_passages // len(hashes)
    passage_sizes = np.bincount(passage_ids)
    byte_counts = np.diff(
        np.concatenate([[0], starts[np.cumsum(passage_sizes)[:-1]], [len(text)]])
    )

    def histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    is_stop_word = (
        _STOP_WORD_HASHES[np.searchsorted(_STOP_WORD_HASHES[:-1], hashes)] == hashes
    )
    word_masks = [
        is_stop_word,
        hashes[1:] == hashes[:-1],
        _flag_repeated(hashes + passage_ids.astype(np.uint64)),
        _flag_repeated(ngram_hashes(hashes, 3)),
    ]
    word_counts = [
        histogram(
            passage_ids,
            np.searchsorted(_LENGTH_BOUNDS, ends - starts),
            len(_LENGTH_BOUNDS) + 1,
        ),
        histogram(passage_ids, hashes.view(np.int64) & (_WORD_BINS - 1), _WORD_BINS),
        *(
            np.bincount(passage_ids[: len(mask)][mask], minlength=num_passages)
            for mask in word_masks
        ),
    ]
    class_counts = histogram(
        np.repeat(np.arange(num_passages), byte_counts), byte_classes, _NUM_CLASSES
    )
    ratios = [
        class_counts / byte_counts[:, None],
        np.column_stack(word_counts) / passage_sizes[:, None],
        passage_sizes / passage_words,
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32)


def _flag_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equals_previous = values[order[1:]] == values[order[:-1]]
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[1:][equals_previous]] = is_repeated[
        order[:-1][equals_previous]
    ] = True
    return is_repeated
