"""Exact token counts of texts and of all their prefixes, without encoding again.

The tokenizer cuts a text into words and merges each word by itself.  Within a
word, dynamic programming goes over its prefixes: the last token of a prefix
is the one token that ends there and that the merge rules keep apart from the
last token before it, so its count is one more than that of the shorter
prefix.  Running sums over the words then give the count at every word end.
They answer how many tokens a cut text has and where a budget ends; only the
word that the cut goes through is looked at again.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.text_blocks import ranges, utf8_views, word_bounds

#: Words whose counts a worker process remembers.
_REMEMBERED = 800_000
#: Letters between the prefixes of a long word that are counted in advance, so that no count waits for a long chain of others.
_STEP = 64


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {**{b: chr(b) for b in own}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


class PrefixCounter(dict):
    """Token counts of words, for a byte-level BPE tokenizer with marked word ends.

    Made from the text of a ``tokenizers`` JSON file.  As a dictionary it maps
    a stretch of text without white space (UTF-8 bytes) to its number in
    :meth:`tables`.
    """

    def __init__(self, spec: str):
        super().__init__()
        rules = json.loads(spec)
        model = rules["model"]
        self._end = model["end_of_word_suffix"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self._vocabulary = frozenset(model["vocab"])
        self._longest = max(map(len, self._vocabulary))
        self._normal = Tokenizer.from_str(spec).normalizer.normalize_str
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        # Without special tokens, the pattern is one that never matches.
        self._special = regex.compile("|".join(map(regex.escape, special)).encode() or b"(?!)")
        self._words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).finditer
        self._letters = _byte_letters()
        self._apart: dict[tuple[str, str], bool] = {}
        self._counted: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all stretches; their numbers are void from then on."""
        self.clear()
        self._first, self._ends, self._tokens, self._totals = array("q", [0]), array("i"), array("i"), array("i")

    def __missing__(self, stretch: bytes) -> int:
        begin = total = 0
        for special in chain(self._special.finditer(stretch), [None]):
            for end, tokens in self._split(stretch[begin:special.start() if special else None]):
                total += tokens
                self._ends.append(begin + end)
                self._tokens.append(total)
            if special:
                begin = special.end()
                total += 1
                self._ends.append(begin)
                self._tokens.append(total)
        self._first.append(len(self._ends))
        self._totals.append(total)
        number = len(self)
        self[stretch] = number
        return number

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the words of each stretch begin in the next two, word ends, tokens up to them, and tokens of each stretch."""
        return tuple(map(np.array, (self._first, self._ends, self._tokens, self._totals)))

    def _split(self, part: bytes) -> Iterator[tuple[int, int]]:
        """End (in bytes of the original) and tokens of each word.

        Where normalising changes characters that combine, words inside such a
        group count with the word that the group ends in.
        """
        text = part.decode()
        normal = self._normal(text)
        if part.isascii() and len(normal) == len(text):
            for word in self._words(normal):
                yield word.end(), self.word(word[0])
            return
        groups, normals = text, normal
        if not _aligned(text, normal):
            groups = regex.findall(r"\X", text)
            normals = list(map(self._normal, groups))
        ends = dict(zip(accumulate(map(len, normals)), accumulate(len(g.encode()) for g in groups)))
        tokens = 0
        for word in self._words("".join(normals)):
            tokens += self.word(word[0])
            if word.end() in ends:
                yield ends[word.end()], tokens
                tokens = 0
        if tokens:
            yield len(part), tokens

    def tokens_before(self, text: bytes, cut: int, ends: Sequence[int], counts: Sequence[int]) -> int:
        """Tokens of the first ``cut`` bytes, without a character that the cut goes through.

        ``ends`` and ``counts`` are the text's ``word_ends`` and ``word_counts``.
        """
        whole = bisect_right(ends, cut)
        if whole and ends[whole - 1] == cut:
            return counts[whole - 1]
        # What is left of a special string can join the word before it.
        known = max(0, whole - 1)
        begin, tokens = (ends[known - 1], counts[known - 1]) if known else (0, 0)
        rest = text[begin:cut].decode("utf-8", "ignore").encode()
        return tokens + sum(self._totals[self[stretch]] for stretch in rest.split())

    def budget_end(self, text: bytes, budget: int, ends: Sequence[int], counts: Sequence[int]) -> int:
        """The most bytes, in whole characters, that have at most ``budget`` tokens."""
        whole = bisect_right(counts, budget)
        if whole == len(ends):
            return len(text)
        begin, tokens = (ends[whole - 1], counts[whole - 1]) if whole else (0, 0)
        special = self._special.match(text, ends[whole])
        end = special.end() if special else ends[whole]
        piece = text[begin:end].decode()
        normal = self._normal(piece)
        cuts = list(accumulate((len(c.encode()) for c in piece), initial=begin))
        word = regex.search(r"\p{L}+$", normal)
        if word and _aligned(piece, normal) and "'" not in piece:
            # One table has the counts of all cuts through a word of letters.
            inside = self.word_prefixes(word[0])
            sizes = accumulate(len(c.encode()) for c in word[0])
            fits = [i for i, size in enumerate(sizes, word.start() + 1) if tokens + inside[size - 1] <= budget]
            return cuts[fits[-1] if fits else word.start()]
        return next((cut for cut in reversed(cuts) if self.tokens_before(text, cut, ends, counts) <= budget), 0)

    def word(self, word: str) -> int:
        """Tokens of one whole word."""
        if word not in self._counted:
            if len(self._counted) >= _REMEMBERED:
                self._counted.clear()
            letters = self._as_letters(word)
            known = {0: (0, "")}
            for end in range(_STEP, len(letters), _STEP):
                self._prefix(letters, end, "", known)
            self._counted[word] = self._prefix(letters, len(letters), self._end, known)[0]
        return self._counted[word]

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of the word when it is cut after 1, 2, ... bytes."""
        letters, known, counts = self._as_letters(word), {0: (0, "")}, []
        for end in range(1, len(letters) + 1):
            counts.append(self._prefix(letters, end, self._end, known)[0])
            if end < len(letters):
                self._prefix(letters, end, "", known)
        return counts

    def _as_letters(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self._letters)

    def _prefix(self, letters: str, end: int, mark: str, known: dict[int, tuple[int, str]]) -> tuple[int, str]:
        """Tokens of the first ``end`` letters, and the last of them.

        ``known`` has the shorter prefixes that the word goes on after, as far
        as they were needed.  ``mark`` is what the last token has at its end if the word ends there.
        """
        vocabulary, apart = self._vocabulary, self._apart
        for begin in range(max(0, end - self._longest), end):
            token = letters[begin:end] + mark
            if token in vocabulary:
                count, before = known.get(begin) or self._prefix(letters, begin, "", known)
                pair = before, token
                if pair not in apart:
                    if len(apart) >= 4 * _REMEMBERED:
                        apart.clear()
                    apart[pair] = self._stay_apart(before, token, mark)
                if apart[pair]:
                    if not mark:
                        known[end] = count + 1, token
                    return count + 1, token
        raise ValueError(f"no token for {letters[:end]!r}")

    def _stay_apart(self, before: str, token: str, mark: str) -> bool:
        """Whether merging both tokens' letters gives these very tokens."""
        plain = token.removesuffix(mark) if mark else token
        parts = [*before, *plain[:-1], plain[-1] + mark]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([before, token] if before else [token])


@lru_cache(maxsize=1)
def _shared_counter(spec: str) -> PrefixCounter:
    """The counter of this worker process, which the tasks that it runs one after the other share."""
    return PrefixCounter(spec)


def _aligned(text: str, normal: str) -> bool:
    """Whether each character was normalised by itself to one character; only U+0130 has a longer lower case."""
    return len(text) == len(normal) and "\u0130" not in text and is_normalized("NFC", text)


def prefix_counts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every whole text and of its prefixes.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``counts`` (the tokens up to
    the end of each stretch between white space, which is the space and U+0009
    to U+000D), ``word_ends`` (where each word of the tokenizer ends, in bytes)
    and ``word_counts`` (the tokens up to there).  With the last two,
    :meth:`PrefixCounter.tokens_before` counts the tokens of a text cut anywhere
    and :meth:`PrefixCounter.budget_end` finds where a budget ends.  ``spec`` is the
    text of the tokenizer's JSON file; the strings of its special tokens count
    as one token each.  A null text counts as empty.  Repeated rows get equal
    results.  Other columns are neither read nor returned; an empty table
    gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(spec)
        lists = lambda values, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                if len(counter) >= _REMEMBERED:
                    counter.forget()
                texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
                data, offsets = utf8_views(batch["text"])
                begins, _, first = word_bounds(data, offsets)
                stretches = np.fromiter(map(counter.__getitem__, chain.from_iterable(map(bytes.split, texts))), np.int64, len(begins))
                begin, ends, tokens, totals = counter.tables()
                n_words, n_stretches = np.diff(begin)[stretches], np.diff(first)
                running = np.concatenate([[0], np.cumsum(totals[stretches])])
                before = running[:-1] - np.repeat(running[first[:-1]], n_stretches)
                words = ranges(begin[stretches], n_words)
                word_ends = ends[words] + np.repeat(begins - np.repeat(offsets[:-1], n_stretches), n_words)
                word_cuts = np.concatenate([[0], np.cumsum(n_words)])[first]
                yield pa.record_batch([batch["id"], pa.array(np.diff(offsets), pa.int64()), pa.array(np.diff(running[first]), pa.int64()),
                                       lists(before + totals[stretches], first), lists(word_ends, word_cuts),
                                       lists(tokens[words] + np.repeat(before, n_words), word_cuts)],
                                      ["id", "n_bytes", "n_tokens", "counts", "word_ends", "word_counts"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long, counts array<int>, word_ends array<int>, word_counts array<int>"
    return given.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def run_prefix_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it is too long for one training sequence."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return prefix_counts(docs, spec).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
