"""SentencePiece BPE encoding and decoding in numpy, many texts at a time.

Texts become one flat array of symbols.  No piece joins the end of one word
with the space before the next, so words are independent and each different
word of a batch is encoded once.  Rounds of merges then run over all words
together: a segmented minimum finds the best-ranked pair of every word, the
pairs are merged, and the arrays are compacted, until no pair is left.

The library merges one pair at a time, leftmost first.  Merging all equal
pairs of a word in one round gives the same pieces unless a merge creates a
pair that ranks before it; for the pieces where the vocabulary allows that,
only the leftmost pair is merged per round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.text_arrays import U64, list_column, map_batches, mix64, run_hashes, text_bytes

_SPACE = 0x2581  # the character that stands for a space inside pieces
_NONE = np.iinfo(np.int32).max
_UNKNOWN = 1 << 24  # symbols of characters outside the vocabulary: this plus the code point
_TABLE_BITS = 19
_MULTIPLIERS = mix64(np.arange(1, 65, dtype=U64)) | U64(1)


class Vocabulary(NamedTuple):
    """Lookup arrays of a model.  Symbols are piece ids; characters without a
    piece of their own have symbols from ``n_pieces`` on."""

    n_pieces: int
    characters: np.ndarray  # code point -> symbol, or -1
    pairs: list[tuple[np.ndarray, np.ndarray]]  # hash tables of symbol pairs and their ranks
    by_rank: np.ndarray  # rank -> merged piece
    repeatable: np.ndarray  # rank -> whether all equal pairs may merge at once
    byte_ids: np.ndarray
    surface: np.ndarray  # bytes of all pieces as they are decoded
    surface_bounds: np.ndarray


def read_vocabulary(model_file: str) -> Vocabulary:
    """The merge and surface tables of a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = model.id_to_piece(list(range(n)))
    byte_ids = np.zeros(256, dtype=np.int32)
    surfaces, scores = [], {}
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte_ids[int(name[1:-1], 16)] = i
            surfaces.append(bytes([int(name[1:-1], 16)]))
        elif model.is_control(i):
            surfaces.append(b"")
        elif model.is_unknown(i):
            surfaces.append(" ⁇ ".encode())
        else:
            scores[name] = (-model.get_score(i), i)
            surfaces.append(name.replace(chr(_SPACE), " ").encode())
    ranked = sorted(scores, key=scores.get)
    rank = {name: r for r, name in enumerate(ranked)}
    symbols = {name: scores[name][1] for name in ranked}
    for char in sorted({c for name in ranked for c in name} - symbols.keys()):
        symbols[char] = n + len(symbols)

    pairs, repeatable = {}, np.ones(len(ranked), dtype=bool)
    for name, r in rank.items():
        for cut in range(1, len(name)):
            left, right = name[:cut], name[cut:]
            if left in symbols and right in symbols:
                pairs[symbols[left] << 32 | symbols[right]] = r
            for part in (left, right):
                if rank.get(part, -1) > r:
                    repeatable[rank[part]] = False
    characters = np.full(0x110000, -1, dtype=np.int32)
    for name in symbols:
        if len(name) == 1:
            characters[ord(name)] = symbols[name]
    return Vocabulary(
        n, characters, _pair_tables(pairs),
        np.array([symbols[name] for name in ranked], dtype=np.int32), repeatable, byte_ids,
        np.frombuffer(b"".join(surfaces), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(s) for s in surfaces]))),
    )


def _flat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if ends.size else 0) + np.repeat(starts - (ends - sizes), sizes)


def _slots(keys: np.ndarray, table: int) -> np.ndarray:
    """Where keys lie in the numbered table: the top bits of a multiplicative hash."""
    return (keys.view(U64) * _MULTIPLIERS[table]) >> U64(64 - _TABLE_BITS)


def _pair_tables(pairs: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash tables of keys and ranks; keys whose slot is taken go to the next table."""
    keys = np.array(list(pairs), dtype=np.int64)
    ranks = np.array(list(pairs.values()), dtype=np.int32)
    tables = []
    while keys.size:
        held = np.full(1 << _TABLE_BITS, -1, dtype=np.int64)
        held_ranks = np.full(1 << _TABLE_BITS, _NONE, dtype=np.int32)
        slots = _slots(keys, len(tables))
        _, first = np.unique(slots, return_index=True)
        held[slots[first]], held_ranks[slots[first]] = keys[first], ranks[first]
        tables.append((held, held_ranks))
        keys, ranks = np.delete(keys, first), np.delete(ranks, first)
    return tables


def _pair_ranks(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ranks of the merged pairs, _NONE where the vocabulary has no such piece."""
    keys = left.astype(np.int64) << 32 | right
    ranks = np.full(keys.size, _NONE, dtype=np.int32)
    left_over = slice(None)
    for table, (held, held_ranks) in enumerate(v.pairs):
        slots = _slots(keys, table)
        found = held[slots]
        here = found == keys
        ranks[left_over] = np.where(here, held_ranks[slots], _NONE)
        more = np.flatnonzero(~here & (found >= 0))  # an empty slot ends the search
        if not more.size:
            break
        left_over = more if table == 0 else left_over[more]
        keys = keys[more]
    return ranks


def _merge_words(v: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merged symbols and their words, ordered by word.  ``word`` is sorted."""
    done_symbols, done_words = [], []
    rank = np.full(symbols.size, _NONE, dtype=np.int32)
    inner = np.flatnonzero(word[:-1] == word[1:])
    rank[inner] = _pair_ranks(v, symbols[inner], symbols[inner + 1])
    while symbols.size:
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(first, symbols.size))
        best = np.minimum.reduceat(rank, first)
        open_ = np.repeat(best != _NONE, sizes)
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            best = np.repeat(best, sizes)[open_]
            symbols, word, rank = symbols[open_], word[open_], rank[open_]
            if not symbols.size:
                break
        else:
            best = np.repeat(best, sizes)
        at = np.flatnonzero(rank == best)
        # Of pairs that overlap, as in "aaa", every second one can merge.
        chained = np.concatenate(([False], (at[1:] == at[:-1] + 1)))
        head = np.maximum.accumulate(np.where(chained, 0, np.arange(at.size)))
        leftmost = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
        at = at[leftmost | (v.repeatable[rank[at]] & ((np.arange(at.size) - head) % 2 == 0))]
        symbols[at] = v.by_rank[rank[at]]
        keep = np.ones(symbols.size, dtype=bool)
        keep[at + 1] = False
        at = at - np.arange(at.size)  # where the merged symbols are once the others are gone
        symbols, word, rank = symbols[keep], word[keep], rank[keep]
        changed = np.concatenate((at, at[at > 0] - 1))
        rank[changed] = _NONE
        changed = changed[changed + 1 < symbols.size]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = _pair_ranks(v, symbols[changed], symbols[changed + 1])
    order = np.argsort(np.concatenate(done_words), kind="stable")
    return np.concatenate(done_symbols)[order], np.concatenate(done_words)[order]


def encode(v: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the bounds of each text."""
    data, offsets = text_bytes(texts)
    if not data.size:
        return np.empty(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    char_at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    filled = np.diff(char_at) > 0
    codes = np.insert(codes, char_at[:-1][filled], _SPACE)  # each text starts with a space
    char_at = char_at + np.concatenate(([0], np.cumsum(filled)))
    codes[codes == 0x20] = _SPACE

    # Words: spaces and what follows them; a character without a symbol is a word.
    own = v.characters[codes]
    known = own >= 0
    space = codes == _SPACE
    begins = ~known
    begins[1:] |= (space[1:] & ~space[:-1]) | ~known[:-1]
    begins[char_at[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], codes.size)
    _, one, which = np.unique(run_hashes((codes + U64(1)) * _MULTIPLIERS[0], starts, ends), return_index=True, return_inverse=True)

    # Each different word once.
    sizes = (ends - starts)[one]
    flat = _flat_ranges(starts[one], sizes)
    word = np.repeat(np.arange(one.size, dtype=np.int32), sizes)
    symbols = np.where(known[flat], own[flat], codes[flat].astype(np.int32) + _UNKNOWN)
    symbols, word = _merge_words(v, symbols, word)
    whole = symbols < v.n_pieces
    ids, sizes = symbols, np.ones(symbols.size, dtype=np.int64)
    if not whole.all():  # characters without a piece become their bytes
        rest = np.flatnonzero(~whole)
        spelled = [_character(v, int(symbol)).encode() for symbol in symbols[rest]]
        sizes[rest] = [len(s) for s in spelled]
        ids = np.repeat(ids, sizes)
        ids[np.repeat(~whole, sizes)] = v.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    token_word = np.repeat(word, sizes)
    bounds = np.searchsorted(token_word, np.arange(one.size + 1))

    n_tokens = np.diff(bounds)[which]
    tokens = ids[_flat_ranges(bounds[:-1][which], n_tokens)]
    word_at = np.searchsorted(starts, char_at)
    return tokens, np.concatenate(([0], np.cumsum(n_tokens)))[word_at]


def _character(v: Vocabulary, symbol: int) -> str:
    """The character that a symbol beyond the pieces stands for."""
    return chr(symbol - _UNKNOWN if symbol >= _UNKNOWN else np.flatnonzero(v.characters == symbol)[0])


def decode(v: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each run of ids; bytes that form no character become U+FFFD."""
    sizes = np.diff(v.surface_bounds)[ids]
    data = v.surface[_flat_ranges(v.surface_bounds[ids], sizes)].tobytes()
    at = np.concatenate(([0], np.cumsum(sizes)))[bounds].tolist()
    texts = (data[a:b] for a, b in zip(at[:-1], at[1:]))
    # The space that encoding puts before a text is not part of it.
    return [text[text[:1] == b" ":].decode("utf-8", "replace") for text in texts]


def encoded(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ``token_ids``, one row per row of ``documents``.

    No begin or end token is added.  A null or empty text has no tokens.
    """
    vocabulary = read_vocabulary(model_file)

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, bounds = encode(vocabulary, batch.column("text"))
        yield {"doc_id": batch.column("doc_id"), "token_ids": list_column(ids, bounds)}

    return map_batches(documents.select("doc_id", "text"), convert, "doc_id long, token_ids array<int>")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """doc_id, token_ids and the ``text`` they stand for; null token_ids give an empty text."""
    vocabulary = read_vocabulary(model_file)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            first = 0
            while first < len(lists):  # a few hundred thousand tokens at a time
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + (1 << 19), side="right")) - 1)
                last = min(last, len(lists))
                part = batch.slice(first, last - first)
                texts = decode(vocabulary, ids[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "token_ids": part.column("token_ids"),
                                                  "text": pa.array(texts, pa.string())})
                first = last

    return tokens.select("doc_id", "token_ids").mapInArrow(convert, "doc_id long, token_ids array<int>, text string")
