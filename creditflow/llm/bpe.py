"""Byte-pair encoding and decoding with a given vocabulary.

A merge joins two neighbours into a vocabulary entry, so where two bytes never
stand side by side inside any entry, no merge can cross: the place is a certain
cut. Texts are split at white space, which no entry contains, then each distinct
word at the certain cuts inside it. Each distinct fragment is encoded once and the
results are strung together. Whole texts are encoded this way, and the ids equal
those of encoding the text in one piece.

The vocabulary file is in the format of the tokenizers library: byte-level
symbols with a mark at the end of words, and no decoder, so that decoding strings
the symbols together with spaces. A NULL text counts as empty and has no ids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import map_rows, text_bytes
from creditflow.llm.textbatch import chunks

MEMORY = 400_000  # distinct words a task remembers
SHORT = 20  # characters of a piece that is not worth cutting

# Number of ids, the ids and the decoded symbols, each joined with spaces.
Coded = tuple[int, str, str]


def coded(ids: list[int], symbols: list[str]) -> Coded:
    return len(ids), " ".join(map(str, ids)), " ".join(symbols)


def strung(parts: list[Coded]) -> Coded:
    return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


class FragmentCoder:
    """Encodes words by fragments; remembers what it has seen."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, models

        spec = json.loads(vocabulary)
        model = spec["model"]
        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        parts = {"vocab": model["vocab"], "merges": merges}
        self.last = models.BPE(**parts, end_of_word_suffix=self.end or None)
        self.inner = models.BPE(**parts)
        self.joined = {pair for entry in model["vocab"]
                       for pair in self._pairs(entry[:-len(self.end)] if self.end and entry.endswith(self.end) else entry)}
        # Plain ASCII words need only lower-casing and the vocabulary's own pattern.
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [step for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if step["type"] == "Split"]
        self.plain = (regex.compile(splits[0]["pattern"]["Regex"])
                      if steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 1 and splits[0]["invert"] else None)
        # Certain cuts between printable ASCII characters, as one pattern.
        printable = [chr(c) for c in range(33, 127)]
        absent = {a: "".join(regex.escape(b) for b in printable if a + b not in self.joined) for a in printable}
        self.cuts = regex.compile("|".join(f"{regex.escape(a)}[{b}]" for a, b in absent.items() if b) or "(?!)")
        self.special = regex.compile("|".join(regex.escape(t) for t in self.added) or "(?!)")
        self.words: dict[bytes, Coded] = {}
        self.fragments: dict[tuple[str, bool], Coded] = {}

    @staticmethod
    def _pairs(symbols: str) -> list[str]:
        return [symbols[i:i + 2] for i in range(len(symbols) - 1)]

    def fragments_of(self, word: str) -> list[tuple[str, bool]]:
        """The word's fragments, each with whether a word ends there."""
        if self.plain and word.isascii() and word.isprintable():
            pieces = self.plain.findall(word.lower())
        else:
            pieces = [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(word))]
        out = []
        for piece in pieces:
            if piece.isascii() and (len(piece) <= SHORT or not self.cuts.search(piece)):
                out.append((piece, True))
                continue
            start = 0
            for i, pair in enumerate(self._pairs(piece), 1):
                if pair not in self.joined:
                    out.append((piece[start:i], False))
                    start = i
            out.append((piece[start:], True))
        return out

    def fragment(self, key: tuple[str, bool]) -> Coded:
        known = self.fragments.get(key)
        if known is None:
            tokens = (self.last if key[1] else self.inner).tokenize(key[0])
            known = self.fragments[key] = coded([t.id for t in tokens], [t.value for t in tokens])
        return known

    def learn(self, words: set[bytes]) -> None:
        """Encode words not seen before."""
        if len(self.words) > MEMORY:
            self.words.clear()
            self.fragments.clear()
        new = list(words.difference(self.words))
        if not new:
            return
        texts = b"\n".join(new).decode("utf-8", "replace").split("\n")
        # Special tokens are rare: one look at all words at once mostly settles it.
        special = self.special.search("\n".join(texts))
        for word, text in zip(new, texts, strict=True):
            if special and self.special.search(text):
                done = self.whole.encode(text, add_special_tokens=False)
                self.words[word] = coded(done.ids, done.tokens)
                continue
            parts = [self.fragment(key) for key in self.fragments_of(text)]
            self.words[word] = parts[0] if len(parts) == 1 else strung(parts)

    def encode(self, texts: list[bytes]) -> list[Coded]:
        split = [t.split() for t in texts]
        self.learn({w for words in split for w in words})
        return [strung([part for part in map(self.words.__getitem__, words) if part[0]]) for words in split]


_coders: dict[int, FragmentCoder] = {}


def coder(vocabulary: str) -> FragmentCoder:
    """One coder for each Python process and vocabulary."""
    key = hash(vocabulary)
    if key not in _coders:
        _coders[key] = FragmentCoder(vocabulary)
    return _coders[key]


def encoded(docs: DataFrame, vocabulary: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns in keep, n_tokens, ids (decimal, joined by a space) and decoded."""
    kinds = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes)

    def run(batch: pa.RecordBatch):
        own = coder(vocabulary)
        for start, texts in chunks(batch["__body"]):
            counts, ids, decoded = zip(*own.encode(texts), strict=True)
            yield {n: batch[n].slice(start, len(texts)) for n in keep} | {
                "n_tokens": list(counts), "ids": list(ids), "decoded": list(decoded)}

    return map_rows(docs.select(*keep, text_bytes(text).alias("__body")), run,
                    kinds + ", n_tokens long, ids string, decoded string")


def token_lists(encoded_docs: DataFrame) -> DataFrame:
    """encoded() with ids as an array of int."""
    return encoded_docs.withColumn("ids", F.when(F.col("ids") == "", F.array().cast("array<int>"))
                                   .otherwise(F.split("ids", " ").cast("array<int>")))
