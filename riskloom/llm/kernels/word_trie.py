"""Batch byte-pair encoding (BPE) of words using a prefix trie.

Removing the last token of an encoding gives the encoding of the shorter prefix. The only state needed
per prefix is therefore its last token, and words with a common prefix reuse the same states.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.kernels.chunks import (
    LATIN_WORD_PATTERN,
    build_latin_translation_table,
)
from riskloom.llm.kernels.texts import sizes_to_offsets

# Longer prefixes are rarely shared, so symbols beyond this depth are encoded separately for each word.
MAX_TRIE_DEPTH = 32

Tokens = tuple[int, ...]


class MergeRules:
    """The merge rules of a BPE model, with each token's rank, right child and length in symbols."""

    def __init__(self, model: dict[str, Any]):
        self._ids: dict[str, int] = model["vocab"]
        self._word_end: str = model.get("end_of_word_suffix") or ""
        vocab_size = max(self._ids.values()) + 1
        self._merged: list[dict[int, int]] = [{} for _ in range(vocab_size)]
        self._rank = [-1] * vocab_size
        self._right = [-1] * vocab_size
        self._length = [1] * vocab_size
        seen = set()
        for rank, rule in enumerate(model["merges"]):
            first, second = rule.split(" ") if isinstance(rule, str) else rule
            left = self._ids[first]
            right = self._ids[second]
            token = self._ids[first + second]
            if token in seen:
                raise ValueError(
                    f"The token {first + second!r} must be made by one merge, before any that uses it"
                )
            seen.update((left, right, token))
            self._merged[right][left] = token
            self._rank[token], self._right[token] = rank, right
            self._length[token] = self._length[left] + self._length[right]

    def _extend(self, states: list[int], symbol: str) -> None:
        """Extend the prefix by `symbol` and append its last token to `states`.

        As merges are applied, a token's left neighbor moves up the right spine of the preceding state's merge
        tree. The token merges with the earliest neighbor not consumed by a prior merge, and the search repeats.
        """
        merged = self._merged
        rank = self._rank
        right = self._right
        length = self._length
        token = self._ids[symbol]
        while length[token] <= len(states) and (merges_by_left := merged[token]):
            neighbor = states[-length[token]]
            parent_rank = inf
            merged_token = None
            while neighbor >= 0:
                if (
                    neighbor in merges_by_left
                    and rank[merges_by_left[neighbor]] < parent_rank
                ):
                    merged_token = merges_by_left[neighbor]
                neighbor, parent_rank = right[neighbor], rank[neighbor]
            if merged_token is None:
                break
            token = merged_token
        states.append(token)

    def _tokens(self, states: list[int]) -> Tokens:
        tokens, end = [], len(states)
        while end:
            tokens.append(states[end - 1])
            end -= self._length[tokens[-1]]
        return tuple(reversed(tokens))

    def encode(self, words: Iterable[str]) -> dict[str, Tokens]:
        """Map each word to its token IDs. Expects distinct, non-empty words.

        Each trie node maps symbols to children. Its None key lists the words whose trie path ends at that node.
        """
        root: dict = {}
        for word in words:
            node = root
            for symbol in word[:-1][:MAX_TRIE_DEPTH]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(None, []).append(word)
        encodings: dict[str, Tokens] = {}
        self._visit(root, [], encodings)
        return encodings

    def _visit(
        self, node: dict, states: list[int], encodings: dict[str, Tokens]
    ) -> None:
        depth = len(states)
        for word in node.pop(None, ()):
            for symbol in word[depth:-1]:
                self._extend(states, symbol)
            self._extend(states, word[-1] + self._word_end)
            encodings[word] = self._tokens(states)
            del states[depth:]
        for symbol, child in node.items():
            self._extend(states, symbol)
            self._visit(child, states, encodings)
            states.pop()


class Codec:
    """A tokenizer that uses the tokenizers library for text processing and `MergeRules` for BPE merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._merges = MergeRules(config["model"])
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._latin = build_latin_translation_table(tokenizer)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def _split(self, text: str) -> Sequence[str | int]:
        """Pre-tokenize a text into normalized words, interleaved with the IDs of any added tokens."""
        if self._latin and LATIN_WORD_PATTERN.fullmatch(text):
            return (text.translate(self._latin),)
        items: list[str | int] = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                items.append(self._added[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                items += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return items

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield the token IDs of each text."""
        pretokenized = [self._split(text) for text in texts]
        encodings = self._merges.encode(
            {item for items in pretokenized for item in items if isinstance(item, str)}
        )
        return (
            [token for item in items for token in encodings.get(item) or (item,)]
            for items in pretokenized
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row) for row in token_lists.to_pylist()], pa.string()
        )
