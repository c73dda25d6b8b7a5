"""Batch byte-pair encoding (BPE) of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix, and a token sequence is a valid
encoding if and only if every adjacent pair is (Berglund and van der Merwe, NCMA 2023). The only state needed per
prefix is therefore its last token: the unique suffix that forms a valid pair with the preceding token. A depth-first
traversal computes this state once per prefix, regardless of how many words share it.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

# Code point offset from the byte-level alphabet that marks a word's last symbol as a distinct end-of-word symbol.
WORD_END_SHIFT = 0x1000
MAX_CACHED_PAIRS = 300_000


@dataclass(slots=True)
class Node:
    """A path-compressed trie node for the prefix ``word[:depth]``. It is terminal if ``depth == len(word)``."""

    word: str
    depth: int
    children: dict[str, "Node"]


def build_trie(words: Iterable[str]) -> Node:
    """Build a path-compressed trie from the words and return its root."""
    root = Node("", 0, {})
    for word in words:
        node, length = root, len(word)
        while node.depth < length:
            symbol = word[node.depth]
            child = node.children.get(symbol)
            if child is None:
                child = node.children[symbol] = Node(word, length, {})
            elif child.depth > node.depth + 1:
                prefix_len = node.depth + 1
                limit = min(child.depth, length)
                while prefix_len < limit and word[prefix_len] == child.word[prefix_len]:
                    prefix_len += 1
                if prefix_len < child.depth:
                    child = node.children[symbol] = Node(
                        word, prefix_len, {child.word[prefix_len]: child}
                    )
            node = child
        node.word = word
    return root


class MergeTable:
    """The reachable tokens of a byte-level BPE model and the merge rules that produce them."""

    def __init__(self, model: dict, alphabet: Iterable[str]):
        vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._apart: dict[int, bool] = {}

        token_texts = {vocabulary[symbol]: symbol for symbol in alphabet}
        token_texts |= {
            vocabulary[symbol + self._word_end]: self._spell(symbol)
            for symbol in token_texts.values()
        }
        undefined_tokens = set()
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            undefined_tokens.update(
                part for part in (left, right) if part not in token_texts
            )
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._ranks[left, right] = rank
                self._origins[merged] = rank, left, right
        if not undefined_tokens.isdisjoint(token_texts):
            raise ValueError("a merge uses a token that only a later merge makes")
        self._tokens = {text: token for token, text in token_texts.items()}

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token IDs. Words must already be in the byte-level alphabet."""
        original_words = {self._spell(word): word for word in words}
        encoded = {}
        # (last token, its start offset) for each prefix of the current path, indexed by prefix length.
        states: list[tuple[int, int]] = [(-1, 0)]
        stack = [(child, 0) for child in build_trie(original_words).children.values()]
        while stack:
            node, parent_depth = stack.pop()
            del states[parent_depth + 1 :]
            self._extend(states, node.word, node.depth)
            if node.depth == len(node.word):
                tokens, length = [], node.depth
                while length:
                    token, length = states[length]
                    tokens.append(token)
                encoded[original_words[node.word]] = tokens[::-1]
            stack += [(child, node.depth) for child in node.children.values()]
        return encoded

    def _extend(self, states: list[tuple[int, int]], word: str, depth: int) -> None:
        """Append a state for each remaining prefix of ``word``, up to length ``depth``."""
        tokens, pair_cache = self._tokens, self._apart
        if len(pair_cache) > MAX_CACHED_PAIRS:
            pair_cache.clear()
        for end in range(len(states), depth + 1):
            for start in range(end - 1, 0, -1):
                token = tokens.get(word[start:end])
                if token is not None:
                    prev_token = states[start][0]
                    is_valid_pair = pair_cache.get(pair_key := prev_token << 32 | token)
                    if is_valid_pair is None:
                        is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                            prev_token, token
                        )
                    if is_valid_pair:
                        states.append((token, start))
                        break
            else:
                states.append((tokens[word[:end]], 0))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether a token pair is a valid encoding.

        Undoes the tokens' merges in reverse rank order, checking for a merge that would cross their boundary.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_boundary = self._origins.get(left, (-1, left, left))
            right_rank, right_boundary, _ = self._origins.get(right, (-1, right, right))
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_boundary
            else:
                # Merges of equal rank apply left to right, so a cross-boundary merge would take precedence.
                rank_limit, right = right_rank + 1, right_boundary
        return False

    def _spell(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT) if self._word_end else word
        )
