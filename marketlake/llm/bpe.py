"""Byte-pair encoding and decoding of whole texts by tree concatenation.

Blanks and line ends always part two tokens, so a text is encoded piece by
piece, and each distinct piece once per task.  A long stretch without a
boundary is one huge word: it is cut into halves until the leaves are short,
all leaves are encoded in parallel, and the halves are joined pairwise.  At
each join a window around the seam is encoded anew and grown until its outer
tokens agree with both sides; everything beyond them is kept as it was.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

from marketlake.llm.common import corpus_table

LEAF = 512            # letters of a long word that are encoded at once
CACHED = 150_000      # entries in each half of a cache

# The words of a text in lower-case Latin-1, as the splitting rule of the tokenizer file has them.
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\\sa-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")

# Letters that stand for bytes in a byte-level vocabulary: visible Latin-1
# characters for themselves, and those from 256 on for the other bytes in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}

Encoded = tuple[int, str, str]


class WordTokenizer:
    """A tokenizer file with word ends, ``definition`` being the text of the file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.suffix = model["end_of_word_suffix"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.names = {i: t for t, i in model["vocab"].items()}
        self.names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        merges = [tuple(m) for m in model["merges"]]
        # The same merges with word ends, and without for the inside of a word that is cut.
        self.word_model = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        self.final = Tokenizer(self.word_model)
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        # Each cache has a young and an old half; what is used again moves to the young one.
        self.pieces: dict[str, Encoded] = {}
        self.old_pieces: dict[str, Encoded] = {}
        self.words: dict[str, Encoded] = {}
        self.old_words: dict[str, Encoded] = {}

    def encode_long(self, word: str) -> list[int]:
        """Encode one long word: all leaves at once, then join neighbours level by level."""
        leaves = [word[i:i + LEAF] for i in range(0, len(word), LEAF)]
        parts = [e.ids for e in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self.final.encode(leaves[-1], add_special_tokens=False).ids)
        while len(parts) > 1:
            joined = [self.join(parts[i], parts[i + 1], ends_word=i + 2 == len(parts))
                      for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[2 * len(joined):]
        return parts[0]

    def join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        """Tokens of the text that ``left`` and ``right`` spell together.

        The window around the seam doubles until its first and last tokens are
        those that the sides have there, or until it takes in a whole side.  A
        sequence encodes its text exactly when each pair of neighbours does, so
        equal tokens at both rims leave nothing to change outside the window.
        """
        reach = 8
        while True:
            a, b = left[-reach:], right[:reach]
            whole_left, whole_right = reach >= len(left), reach >= len(right)
            text = "".join(map(self.names.__getitem__, a + b))
            if ends_word and whole_right:
                window = self.final.encode(text.removesuffix(self.suffix), add_special_tokens=False).ids
            else:
                window = self.inner.encode(text, add_special_tokens=False).ids
            if (whole_left or window[:2] == a[:2]) and (whole_right or window[-2:] == b[-2:]):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def written(self, ids: list[int]) -> Encoded:
        return len(ids), " ".join(map(str, ids)), " ".join(map(self.names.__getitem__, ids))

    def encode_word(self, word: str) -> Encoded:
        found = self.words.get(word)
        if not found:
            if len(self.words) >= CACHED:
                self.words, self.old_words = {}, self.words
            found = self.words[word] = self.old_words.get(word) or self.written(
                self.encode_long(word) if len(word) > LEAF else [t.id for t in self.word_model.tokenize(word)])
        return found

    def encode_piece(self, piece: str) -> Encoded:
        """Encode a piece of text without a blank, which may still hold several words."""
        if "<|" in piece and any(s in piece for s in self.specials):
            return self.written(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if piece.isprintable() and max(piece, default="") < "\u0100":
            words = LATIN_WORDS.findall(piece.lower())
            if not piece.isascii():
                words = [w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in words]
        else:
            plain = self.tokenizer.normalizer.normalize_str(piece)
            words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return self.encode_word(words[0]) if len(words) == 1 else joined(map(self.encode_word, words))

    def encode(self, text: str) -> Encoded:
        """Number of tokens, their ids and the decoded text, ids and tokens parted by blanks."""
        pieces = text.replace("\n", " ").split(" ")
        if len(self.pieces) > CACHED:
            self.pieces, self.old_pieces = {}, self.pieces
        for piece in pieces:
            if piece not in self.pieces:
                self.pieces[piece] = self.old_pieces.get(piece) or self.encode_piece(piece)
        return joined(map(self.pieces.__getitem__, pieces))


def joined(parts: Iterable[Encoded]) -> Encoded:
    """One encoding of consecutive parts of a text."""
    found = [part for part in parts if part[0]]
    if len(found) < 2:
        return found[0] if found else (0, "", "")
    counts, ids, tokens = zip(*found)
    return sum(counts), " ".join(ids), " ".join(tokens)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: str, digests: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``doc_id, n_tokens, ids, decoded``: the token ids parted by blanks
    and the text they decode to.  With ``digests`` the last two are replaced by
    their SHA-256, ``ids_sha256`` and ``decoded_sha256``.  A null text counts as
    empty and has no tokens.  Repeated documents give repeated rows.
    """
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                rows = (tokenizer.encode(text or "") for text in part["text"])
                if digests:
                    rows = ((n, sha256(ids), sha256(decoded)) for n, ids, decoded in rows)
                counts, ids, decoded = zip(*rows)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_tokens": counts,
                                    "a": ids, "b": decoded})

    a, b = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
    return (documents.select("doc_id", "text")
            .mapInPandas(encode, "doc_id long, n_tokens long, a string, b string")
            .withColumnsRenamed({"a": a, "b": b}))


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return encode_texts(corpus_table(spark, corpus_dir, "documents"), tokenizer_definition(), digests=True)
