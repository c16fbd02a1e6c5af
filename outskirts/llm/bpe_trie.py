"""Batch byte-pair encoding (BPE) using a depth-first traversal of a trie of the input words.

Removing the last token of an encoding gives the encoding of the remaining prefix, so it is enough to
store the last token of each prefix. That is the unique token that ends at that position and would not
be merged with the preceding token (van Antwerpen and Neubeck, 2024). Words with a common prefix share
these states, so each state is computed only once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

_MAX_CACHE_ENTRIES = 170_000
# Packing two token ids into one integer uses a third of the memory of a tuple.
_PAIR_KEY_BASE = 1 << 21
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
# Key that marks the end of a word in a trie node. All other keys are edge labels.
_TERMINAL_KEY = ""
_MAX_BRANCHING_DEPTH = 128


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches `_MAX_CACHE_ENTRIES`."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


def _trie_insert(node: dict, symbols: str) -> None:
    """Insert a word. Symbols past `_MAX_BRANCHING_DEPTH` share one edge, which limits the nodes a long word adds."""
    for symbol in symbols[:_MAX_BRANCHING_DEPTH]:
        node = node.get(symbol) or node.setdefault(symbol, {})
    if suffix := symbols[_MAX_BRANCHING_DEPTH:]:
        node = node.setdefault(suffix, {})
    node[_TERMINAL_KEY] = symbols


class TrieBpe:
    """BPE encoder built from the `model` section of a tokenizer file.

    Words are represented internally as symbol strings, with one character per single-character token.
    """

    def __init__(self, model: dict):
        if model.get("type", "BPE") != "BPE" or any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(
                f"need a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._unknown = chr(vocab[model["unk_token"]]) if model.get("unk_token") else ""
        char_symbols = {
            ord(text): chr(token) for text, token in vocab.items() if len(text) == 1
        }
        self._inner = defaultdict(lambda: self._unknown, char_symbols)
        self._final = {
            text[0]: chr(token)
            for text, token in vocab.items()
            if text and text[1:] == suffix
        }
        token_symbols = {
            ord(symbol): symbol
            for symbol in (*self._inner.values(), *self._final.values(), *self._unknown)
        }

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            vocab[left] * _PAIR_KEY_BASE + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        # Maps each token to the merge that produces it: (rank, left token, right token).
        self._origins: dict[int, tuple] = dict.fromkeys(token_symbols, (-1, None, None))
        last_merge_rank = {
            vocab[left + right]: rank for rank, (left, right) in enumerate(merges)
        }
        for rank, merge_pair in enumerate(merges):
            left, right, token = (
                vocab[text] for text in (*merge_pair, "".join(merge_pair))
            )
            if (
                max(last_merge_rank.get(left, -1), last_merge_rank.get(right, -1))
                > rank
            ):
                raise ValueError(
                    f"the merge {merge_pair} comes before one that makes its parts"
                )
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                token_symbols[token], self._origins[token] = token_symbols[
                    left
                ] + token_symbols[right], (rank, left, right)

        self._tokens = {
            symbols: (token, len(symbols)) for token, symbols in token_symbols.items()
        }
        self._beginnings = {
            symbols[:end] for symbols in self._tokens for end in range(len(symbols) + 1)
        }
        self._steps, self._fits = _BoundedCache(self._step), _BoundedCache(
            lambda pair_key: self._stay_apart(*divmod(pair_key, _PAIR_KEY_BASE))
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the boundary between two adjacent tokens.

        Undoes the tokens' merges in reverse order to check every intermediate pair at the boundary.
        """
        while self._ranks.get(left * _PAIR_KEY_BASE + right, math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one that crosses the boundary.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def _step(self, tail: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix of `tail` that is a token prefix, and the tokens that are suffixes of it.

        Tokens are listed as `(token, length)`, longest first.
        """
        while tail not in self._beginnings:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        return tail, [
            self._tokens[suffix] for suffix in suffixes if suffix in self._tokens
        ]

    def _spell(self, word: str) -> str:
        return word[:-1].translate(self._inner) + self._final.get(
            word[-1], self._unknown
        )

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word. Words must be non-empty."""
        word_symbols = {word: self._spell(word) for word in set(words)}
        root = {}
        for symbols in word_symbols.values():
            _trie_insert(root, symbols)
        encodings = dict(self._walk(root))
        return {word: encodings[symbols] for word, symbols in word_symbols.items()}

    def _walk(self, root: dict) -> Iterator[tuple[str, list[int]]]:
        """Yield each word in the trie with its token ids.

        `path[d]` holds the last `(token, length)` in the encoding of the prefix of length d.
        """
        transitions = self._steps
        is_compatible = self._fits
        path = [None]
        stack = [("", root, 0, "")]
        while stack:
            label, node, depth, tail = stack.pop()
            del path[depth + 1 :]
            for symbol in label:
                depth += 1
                tail, candidates = transitions[tail + symbol]
                for candidate in candidates:
                    token, length = candidate
                    if (
                        length == depth
                        or is_compatible[
                            path[depth - length][0] * _PAIR_KEY_BASE + token
                        ]
                    ):
                        path.append(candidate)
                        break
            for key, child in node.items():
                if key == _TERMINAL_KEY:
                    yield child, _backtrack_ids(path)
                else:
                    stack.append((key, child, depth, tail))


def _backtrack_ids(path: list) -> list[int]:
    ids, depth = [], len(path) - 1
    while depth:
        token, length = path[depth]
        ids.append(token)
        depth -= length
    return ids[::-1]
