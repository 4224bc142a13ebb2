"""Byte-pair encoding and decoding as streams with bounded memory.

The encoder is a transducer over a word's symbols. For every prefix of a word
there is exactly one token that ends its encoding, namely the one that may
follow the last token of the prefix before it; two tokens may stand side by
side when encoding their joined symbols gives the same two tokens back. The
encoder keeps that last token for each recent prefix. No token is longer than
the merge list's lookahead (its longest token), so what comes next can only
build on that many prefixes: once these agree on an earlier token, it is final
and is emitted. Words of any length are thus encoded in constant memory. Words
no longer than the lookahead, nearly all, fit the encoder's window whole; they
are merged there at once, many words together.

The tokenizer file's own steps come first: NFC, white space to single blanks,
lower case, and the split into words. Texts may hold the strings of special
tokens, which become those tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tables import read, slices

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, with what else stands between two blanks, whose ids a worker remembers; then it starts anew.
REMEMBERED_CHUNKS = 150_000
#: Pairs of tokens that the encoder remembers.
REMEMBERED_PAIRS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files of byte-level tokenizers."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class StreamEncoder:
    """Tokens of a merge list for a stream of symbols, each emitted as soon as it is final."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str) -> None:
        self.vocabulary, self.word_end = vocabulary, word_end
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.halves = {left + right: (left, right) for left, right in self.ranks}
        self.borders: tuple[dict, dict] = ({}, {})
        #: Symbols that the longest token joins: how far the encoder must look ahead and back.
        self.lookahead = max(len(token.removesuffix(word_end)) for token in vocabulary)
        self.adjacent: dict[tuple[str, str], bool] = {}
        #: Every string that some token ends with, and whether it is a token that its own symbols encode to.
        #: No other token is ever emitted, and looking further back than these strings is in vain.
        whole = [token for token in vocabulary if self.merged(self.split(token)) == [token]]
        self.known = dict.fromkeys((token[i:] for token in whole for i in range(len(token.removesuffix(word_end)))), False)
        self.known |= dict.fromkeys(whole, True)

    def merged(self, symbols: list[str]) -> list[str]:
        """The plain rule for short runs: join the pair of lowest rank, leftmost first, until none is left."""
        symbols = list(symbols)
        while len(symbols) > 1:
            pairs = [self.ranks.get(pair, len(self.ranks)) for pair in zip(symbols, symbols[1:])]
            best = min(pairs)
            if best == len(self.ranks):
                break
            at = pairs.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def split(self, token: str) -> list[str]:
        """The symbols of a token; the word end belongs to the last one."""
        bare = token.removesuffix(self.word_end)
        return list(bare) if bare == token else [*bare[:-1], bare[-1] + self.word_end]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge ever joins their parts across the border.

        The parts at the border grow as merges of higher ranks come up. A merge
        across takes place when it comes before both parts grow; between equal
        ranks the leftmost pair goes first.
        """
        endings, beginnings = self._border(left, 1), self._border(right, 0)
        never, i, j = len(self.ranks), 0, 0
        apart = True
        while True:
            (x, x_grows), (y, y_grows) = endings[i], beginnings[j]
            rank = self.ranks.get((x, y), never)
            if rank < x_grows and rank <= y_grows and rank < never:
                apart = False
                break
            if x_grows == y_grows == never:
                break
            if x_grows <= y_grows:
                i += 1
            else:
                j += 1
        if len(self.adjacent) >= REMEMBERED_PAIRS:
            self.adjacent.clear()
        self.adjacent[left, right] = apart
        return apart

    def _border(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts of ``token`` at its beginning (0) or end (1), smallest first, each with the rank at which it grows."""
        parts = self.borders[side].get(token)
        if parts is None:
            parts, part = [(token, len(self.ranks))], token
            while part in self.halves:
                grows = self.ranks[self.halves[part]]
                part = self.halves[part][side]
                parts.append((part, grows))
            parts.reverse()
            self.borders[side][token] = parts
        return parts

    def tokens(self, word: str) -> Iterator[str]:
        """Encode one word of symbols; the word end belongs to its last one."""
        # For each prefix from ``start`` on: its last token and the length before that token.
        lasts, befores = [""], [0]
        known, adjacent, lookahead = self.known, self.adjacent, self.lookahead
        start, size = 0, len(word)
        for end in range(1, size + 1):
            mark = self.word_end if end == size else ""
            for before in range(end - 1, max(start, end - lookahead) - 1, -1):
                token = word[before:end] + mark
                whole = known.get(token)
                if whole is None:
                    break
                if whole:
                    left = lasts[before - start]
                    fits = not before or adjacent.get((left, token))
                    if fits is None:
                        fits = self.may_follow(left, token)
                    if fits:
                        lasts.append(token)
                        befores.append(before)
                        break
            if end - start >= 2 * lookahead and end < size:
                settled = self._settled(befores, start, end)
                yield from self._path(lasts, befores, start, settled)
                del lasts[: settled - start], befores[: settled - start]
                start = settled
        yield from self._path(lasts, befores, start, size)

    @staticmethod
    def _path(lasts: list[str], befores: list[int], start: int, end: int) -> list[str]:
        """The tokens between two prefixes, found from the back."""
        path = []
        while end > start:
            path.append(lasts[end - start])
            end = befores[end - start]
        return path[::-1]

    def _settled(self, befores: list[int], start: int, end: int) -> int:
        """The longest prefix that the encodings of all recent prefixes share."""
        heads = set(range(end - self.lookahead + 1, end + 1))
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(max(start, befores[furthest - start]))
        return heads.pop()


class Tokenizer:
    """Encoder and decoder of a byte-level tokenizer file with word ends."""

    def __init__(self, spec: str) -> None:
        """``spec`` is the JSON text of the tokenizer file."""
        rules = json.loads(spec)
        model = rules["model"]
        self.vocabulary, self.word_end = model["vocab"], model["end_of_word_suffix"]
        self.stream = StreamEncoder(self.vocabulary, map(tuple, model["merges"]), self.word_end)
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "((?!))")
        self.split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        # What the tables of merges say of a pair of ids: its rank and the id it becomes.
        pairs = [(self.vocabulary[a] << 32 | self.vocabulary[b], rank, self.vocabulary[a + b]) for (a, b), rank in self.stream.ranks.items()]
        self.pairs, self.ranks, self.joined = np.array(sorted(pairs), np.int64).T.copy()
        self.inner = np.array([self.vocabulary[x] for x in self.symbols.values()], np.int64)
        self.last = np.array([self.vocabulary[x + self.word_end] for x in self.symbols.values()], np.int64)
        # Ids of what stands between blanks. Special tokens have a blank in front, so no text looks like one.
        self.specials = {" " + x: number.to_bytes(4, "little") for x, number in self.special.items()}
        self.chunks = dict(self.specials)
        names = self.vocabulary | self.special
        self.names = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name
        self.pieces = [name.encode() for name in self.names]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of ids (or one beyond all) and the id it becomes."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], len(self.ranks)), self.joined[at]

    def _short(self, words: list[bytes]) -> list[bytes]:
        """Encode words that the encoder's window holds whole, all at once: one merge of each word at a time."""
        sizes = np.array([len(word) for word in words])
        codes = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        tokens = self.inner[codes]
        tokens[ends - 1] = self.last[codes[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        never = len(self.ranks)
        # Each token with its right neighbour; the last of a word has none.
        ranks, joined = self._rank(tokens, np.append(tokens[1:], 0))
        ranks[ends - 1] = never
        parts = []
        while len(tokens):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            place = np.arange(len(tokens))
            best = np.minimum.reduceat(ranks << 32 | place, firsts)
            open_words = best >> 32 < never
            done = ~np.repeat(open_words, np.diff(np.append(firsts, len(tokens))))
            parts.append((word[done], tokens[done]))
            at = best[open_words] & 0xFFFFFFFF
            closes = word[np.minimum(at + 2, len(word) - 1)] != word[at]
            closes |= at + 2 >= len(word)
            tokens[at] = joined[at]
            kept = ~done
            kept[at + 1] = False
            # Only the pairs on both sides of a merge change.
            right = np.minimum(at + 2, len(tokens) - 1)
            ranks[at], joined[at] = self._rank(tokens[at], tokens[right])
            ranks[at[closes]] = never
            left = at[(at > 0) & (word[at - 1] == word[at])]
            ranks[left - 1], joined[left - 1] = self._rank(tokens[left - 1], tokens[left])
            word, tokens, ranks, joined = word[kept], tokens[kept], ranks[kept], joined[kept]
        owner, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(owner, kind="stable")
        data = ids[order].astype("<u4").tobytes()
        bounds = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [data[start:end] for start, end in zip([0, *bounds], bounds)]

    def _long(self, word: bytes) -> bytes:
        symbols = word.decode("latin-1").translate(self.symbols)
        return np.fromiter(map(self.vocabulary.__getitem__, self.stream.tokens(symbols)), "<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode the words of ``chunks`` and remember the ids of each chunk."""
        split = {chunk: self.split.findall(chunk) for chunk in chunks}
        words = list({word for found in split.values() for word in found})
        data = [word.encode() for word in words]
        short = [i for i, word in enumerate(data) if len(word) <= self.stream.lookahead]
        ids = dict(zip((words[i] for i in short), self._short([data[i] for i in short]) if short else []))
        for word, raw in zip(words, data, strict=True):
            if word not in ids:
                ids[word] = self._long(raw)
        for chunk, found in split.items():
            self.chunks[chunk] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def _between_blanks(self, text: str) -> list[str]:
        """What lies between the blanks of a text, in lower case; no word holds white space."""
        out = []
        for part in self.special_strings.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(" " + part)
            else:
                # Lower case letter by letter: a capital sigma at a word's end is no exception.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += plain.replace("\n", " ").split(" ")
        return out

    def forget(self) -> None:
        """Give up the ids remembered so far."""
        self.chunks = dict(self.specials)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        chunks = [self._between_blanks(text) for text in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.forget()
        self._learn(set().union(*chunks) - self.chunks.keys())
        return [b"".join(map(self.chunks.__getitem__, found)) for found in chunks]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names joined by blanks, as UTF-8: what tokenizer files without a decoder define."""
        return b" ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def readable(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece; words end in a blank.

        The state is the incomplete UTF-8 character at the end of what was
        read. Bytes that form no character become U+FFFD.
        """
        values = {symbol: byte for byte, symbol in self.symbols.items()}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for number in ids:
            name = self.names[number]
            if name in self.special:
                yield state.decode(b"", final=True) + name
                state.reset()
                continue
            bare = name.removesuffix(self.word_end)
            yield state.decode(bytes(map(values.__getitem__, bare)) + b" " * (bare != name))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def _tokenizer(spec: Broadcast) -> Tokenizer:
    """One tokenizer for each Python worker; that of an earlier job is given up."""
    return Tokenizer(spec.value)


def tokenizer_spec(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The tokenizer file of ``folder`` (default: environment variable TOKENIZER_DIR), sent to every executor once.

    A file of a vocabulary has a fixed size, about 2 MB.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_digests(docs: DataFrame, spec: Broadcast, with_ids: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 and decoded_sha256; and the ids themselves, if asked for.

    ``ids`` are little-endian unsigned 32-bit integers. The checksums are of these
    bytes and of the text decoded from them. A null text is empty.
    """
    fields = {"doc_id": "bigint"} | ({"ids": "binary"} if with_ids else {}) | {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields.items()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode([text or "" for text in part["text"].to_pylist()]), strict=True):
                decoded = hashlib.sha256(tokenizer.decode(ids)).hexdigest()
                rows.append({"doc_id": doc_id, "ids": ids, "n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(), "decoded_sha256": decoded})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        tokenizer.forget()  # the worker may go on to other work

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return token_digests(read(spark, data_dir, "documents"), tokenizer_spec(spark))
