"""Streaming byte-pair encoding and decoding with constant memory.

For the word-end vocabularies that lower-case text and mark a word's last
symbol. The encoder reads a word symbol by symbol. For every prefix it keeps
the last token of that prefix's encoding, which is the one token that the token
before it leaves intact. A later token starts at most one token length back, so
once the chains of those last states agree on a token, no further input can
change it and it is emitted. That token length, taken from the merge list, is
the lookahead. The decoder feeds the bytes of each id through an incremental
UTF-8 decoder.

Defined results for odd input: a null text is empty and has no tokens; special
tokens in a text are encoded as such; rows are encoded one by one, so repeated
rows, null ids and other columns have no effect.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from commentstream.llm.common import with_columns
from commentstream.llm.packing import byte_of_symbol

WORD_END = "</w>"
BLOCK_CHARS = 1 << 16  # text that is split into words at once
CACHED_WORDS = 300_000  # twice as many are held at most
CACHED_PAIRS = 1_000_000


def _latin_class(*categories: str) -> str:
    """A regex class body with the Latin characters (up to U+017F) of some Unicode categories."""
    return "".join(re.escape(chr(p)) for p in range(0x180) if unicodedata.category(chr(p))[0] in categories)


LETTERS, NUMBERS = _latin_class("L"), _latin_class("N")
SPACES = r"\t\n\x0b\x0c\r\x20\x85\xa0"
# Latin text splits by this pattern as the vocabulary's own rule does; anything else goes through that rule.
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
NOT_LATIN = re.compile("[^\x00-įı-ſ]")
SPACE = re.compile(f"[{SPACES}]")


class Codec:
    """Encoder and decoder for the JSON text of one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        model = content["model"]
        self.byte_of = byte_of_symbol()
        self.symbol_of = {byte: symbol for symbol, byte in self.byte_of.items()}
        self.library = Tokenizer.from_str(vocabulary)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.inner = {t: i for t, i in model["vocab"].items() if not t.endswith(WORD_END)}
        self.final = {t.removesuffix(WORD_END): i for t, i in model["vocab"].items() if t.endswith(WORD_END)}
        self.text_of = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[model["vocab"][left], model["vocab"][right]] = rank, model["vocab"][left + right]
        self.lookahead = max(map(len, [*self.inner, *self.final]))
        self.intact: dict[tuple[int, int], bool] = {}

    def _symbols(self, token: int) -> list[int]:
        text = self.text_of[token]
        stem = text.removesuffix(WORD_END)
        ids = [self.inner[symbol] for symbol in stem]
        return [*ids[:-1], self.final[stem[-1]]] if text != stem else ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens by rank gives back these two tokens."""
        known = self.intact.get((left, right))
        if known is None:
            parts = [*self._symbols(left), *self._symbols(right)]
            while len(parts) > 1:
                rank, at = min((self.merges.get(pair, (len(self.merges), 0))[0], at)
                               for at, pair in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == len(self.merges):
                    break
                parts[at:at + 2] = [self.merges[parts[at], parts[at + 1]][1]]
            if len(self.intact) >= CACHED_PAIRS:
                self.intact.clear()
            known = self.intact[left, right] = parts == [left, right]
        return known

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, given symbol by symbol, each emitted once it is stable."""
        window = ""  # the symbols after the last emitted token
        last: list[int | None] = [None]  # the last token of the encoding of each prefix of ``window``
        size: list[int] = [0]
        before: int | None = None  # the token emitted last

        def extend(vocabulary: dict[str, int]) -> None:
            end = len(window)
            for length in range(min(end, self.lookahead), 0, -1):
                token = vocabulary.get(window[end - length:])
                if token is None:
                    continue
                previous = last[end - length] if end > length else before
                if previous is None or self._stay_apart(previous, token):
                    last.append(token)
                    size.append(length)
                    return
            raise ValueError(f"no encoding for {window!r}")

        waiting = None
        for symbol in symbols:
            if waiting is not None:
                window += waiting
                extend(self.inner)
                if len(window) >= 4 * self.lookahead:
                    stable = self._agreed(size)
                    if stable:
                        yield from self._tokens(last, size, stable)
                        before = last[stable]
                        window, last, size = window[stable:], [None, *last[stable + 1:]], [0, *size[stable + 1:]]
            waiting = symbol
        if waiting is not None:
            window += waiting
            extend(self.final)
            yield from self._tokens(last, size, len(window))

    def _agreed(self, size: list[int]) -> int:
        """The furthest token end on the chain of every state that a later token can follow."""
        ends = set(range(len(size) - self.lookahead, len(size)))
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - size[furthest])
        return ends.pop()

    @staticmethod
    def _tokens(last: list[int | None], size: list[int], end: int) -> list[int]:
        tokens = []
        while end:
            tokens.append(last[end])
            end -= size[end]
        return tokens[::-1]

    def encode_word(self, word: str) -> list[int]:
        return list(self.stream(self.symbol_of[byte] for byte in word.encode()))

    def _words(self, text: str) -> Iterator[list[str]]:
        """Lists of normalised words, about ``BLOCK_CHARS`` characters at a time."""
        at = 0
        while at < len(text):
            cut = SPACE.search(text, at + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            block = text[at:end]
            if NOT_LATIN.search(block):
                normal = self.library.normalizer.normalize_str(block)
                yield [bytes(map(self.byte_of.__getitem__, word)).decode()
                       for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
            else:
                yield LATIN_WORD.findall(block.lower())
            at = end

    def pieces(self, text: str) -> Iterator[list[str] | int]:
        """Lists of words, and the ids of special tokens between them."""
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                yield self.special[part]
            else:
                yield from self._words(part)

    def encode(self, text: str) -> Iterator[int]:
        for piece in self.pieces(text):
            if isinstance(piece, int):
                yield piece
            else:
                for word in piece:
                    yield from self.encode_word(word)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, given id by id: word ends become spaces and bytes become characters when complete."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            text = self.text_of[token]
            if token in self.special.values():
                yield state.decode(b"", True) + text
                state.reset()
                continue
            stem = text.removesuffix(WORD_END)
            yield state.decode(bytes(map(self.byte_of.__getitem__, stem))) + " " * (text != stem)
        yield state.decode(b"", True)

    def decode_symbols(self, ids: Iterable[int]) -> str:
        """The vocabulary's own spelling of the tokens, joined by spaces: what a vocabulary without decoder gives."""
        return " ".join(map(self.text_of.__getitem__, ids))


class _Words(dict):
    """The ids and the decoded symbols of each word, both as text; words not met for long leave."""

    def __init__(self, own: Codec) -> None:
        self.own, self.older = own, {}

    def __missing__(self, word: str) -> tuple[str, str]:
        entry = self.older.get(word)
        if entry is None:
            ids = self.own.encode_word(word)
            entry = " ".join(map(str, ids)), self.own.decode_symbols(ids)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = entry
        return entry


@functools.cache
def codec(vocabulary: str) -> tuple[Codec, _Words]:
    own = Codec(vocabulary)
    return own, _Words(own)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``ids``, the token ids of each text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own, _ = codec(vocabulary)
        return {"ids": pa.array([list(own.encode(text.as_py() or "")) for text in batch.column(text_col)],
                                pa.list_(pa.int32()))}

    return with_columns(docs, "ids array<int>", encode)


def decode_ids(rows: DataFrame, vocabulary_path: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` plus ``decoded``, the readable text of each list of ids; a null list gives an empty text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own, _ = codec(vocabulary)
        return {"decoded": pa.array(["".join(own.decode(ids.as_py() or ())) for ids in batch.column(ids_col)],
                                    pa.string())}

    return with_columns(rows, "decoded string", decode)


def round_trip_digests(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The hashes cover the decimal ids and the decoded tokens, each joined by one
    space, and are fed block by block.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own, entries = codec(vocabulary)
        counts, ids_hashes, text_hashes = [], [], []
        for value in batch.column(text_col):
            n_tokens, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
            for piece in own.pieces(value.as_py() or ""):
                if isinstance(piece, int):
                    found = [(str(piece), own.decode_symbols([piece]))]
                else:
                    found = list(map(entries.__getitem__, piece))
                if not found:
                    continue
                ids = " ".join([ids for ids, _ in found])
                space = " " * (n_tokens > 0)
                ids_hash.update((space + ids).encode())
                text_hash.update((space + " ".join([text for _, text in found])).encode())
                n_tokens += ids.count(" ") + 1
            counts.append(n_tokens)
            ids_hashes.append(ids_hash.hexdigest())
            text_hashes.append(text_hash.hexdigest())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_hashes, pa.string()),
                "decoded_sha256": pa.array(text_hashes, pa.string())}

    return with_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", encode)
