"""The two steps of a byte-level BPE tokenizer, each as a deterministic machine with finite memory.

:class:`WordSplitter` reads characters and writes bytes and word breaks. :class:`MergeCounter`
reads the bytes of a word and says by how much each changes the word's number of tokens.
"""

import json
from functools import cache
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

from opslens.llm.vocabularies import is_plain_byte_bpe

# Sentinel values that the splitter emits in addition to bytes.
WORD_BREAK, ADDED_TOKEN = -1, -2

# Suffixes that the byte-level pre-tokenizer regex splits into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

NO_TOKEN = -1


class SplitState(NamedTuple):
    """The character class that would continue the current word, and the lookahead buffer."""

    run: str = ""
    held: str = ""


class WordSplitter:
    """Splits text like the byte-level pre-tokenizer, after extracting added tokens.

    A word is a contraction or a run of letters, numbers, other symbols or whitespace. The last
    character of a whitespace run is split off and, if it is a plain space, prefixed to the next
    word. Characters are buffered only until there is enough lookahead to apply these rules.
    """

    def __init__(self, added_tokens: list[str]) -> None:
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._unfinished = {
            token[:size] for token in added_tokens for size in range(1, len(token))
        }

    def step(self, state: SplitState, character: str) -> tuple[SplitState, list[int]]:
        """Return the next state and the output. An empty string marks the end of the text."""
        run_kind = state.run
        buffer = state.held + character
        output = []
        at_end = not character
        while buffer and (at_end or buffer not in self._unfinished):
            if added_token := self._added_at(buffer):
                run_kind, buffer = "", buffer[len(added_token) :]
                output.append(ADDED_TOKEN)
                continue
            if not (
                decision := self._decide(run_kind, *self._plain_start(buffer, at_end))
            ):
                break
            size, starts_word, run_kind = decision
            output += [WORD_BREAK] * starts_word + list(buffer[:size].encode())
            buffer = buffer[size:]
        return (
            (SplitState(), [*output, WORD_BREAK])
            if at_end
            else (SplitState(run_kind, buffer), output)
        )

    def _added_at(self, text: str) -> str:
        return next((token for token in self._added if text.startswith(token)), "")

    def _plain_start(self, buffer: str, at_end: bool) -> tuple[str, bool]:
        """Return the prefix known to be outside any added token, and whether it is complete."""
        for size in range(1, len(buffer)):
            if self._added_at(buffer[size:]):
                return buffer[:size], True
            if not at_end and buffer[size:] in self._unfinished:
                return buffer[:size], False
        return buffer, at_end

    @staticmethod
    def _decide(
        run_kind: str, text: str, is_complete: bool
    ) -> tuple[int, bool, str] | None:
        """Return (length to emit, starts a word, next run kind), or None if more input is needed."""
        kind = character_kind(text[0])
        if kind == "space":
            if len(text) == 1 and not is_complete:
                return None
            if len(text) > 1 and (next_kind := character_kind(text[1])) != "space":
                return 1, True, next_kind if text[0] == " " else ""
        elif kind != run_kind:
            for contraction in CONTRACTIONS:
                if text.startswith(contraction):
                    return len(contraction), True, ""
                if not is_complete and contraction.startswith(text):
                    return None
        return 1, kind != run_kind, kind


@cache
def character_kind(character: str) -> str:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for kind, example in (("letter", "a"), ("number", "1"), ("sign", "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return "space"


class MergeCounter:
    """Tracks a word's token count incrementally, one byte at a time.

    A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is (Berglund
    and van der Merwe, "Formalizing BPE tokenization", 2023). A word's last token is therefore the
    unique suffix token that may follow the last token of the remaining prefix. The state only needs
    the candidate token start positions, stored as a flat list of triples: the trie node reached
    from that position, the preceding token, and the number of tokens counted since.

    Single-byte tokens use their byte value as their id. Other ids are assigned in merge order.
    """

    WORD_START = (0, NO_TOKEN, 0)

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        token_ids = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, int]] = [(NO_TOKEN, NO_TOKEN)] * 256
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = token_ids.get(left, NO_TOKEN), token_ids.get(right, NO_TOKEN)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if NO_TOKEN not in pair and self._stay_apart(*pair):
                token_ids[left + right] = self._merged[pair] = len(self._halves)
                self._halves.append(pair)

        self._children: dict[int, int] = {}
        self._token_at = [NO_TOKEN]
        for token, token_id in token_ids.items():
            node = 0
            for byte in token:
                node = self._children.setdefault(node << 8 | byte, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(NO_TOKEN)
            self._token_at[node] = token_id
        self._inner_nodes = {edge >> 8 for edge in self._children}

    def step(self, state: list[int], byte: int) -> tuple[list[int], int]:
        """Return the next state and the token count delta, which can be negative."""
        next_state, last_token, delta = [], NO_TOKEN, 0
        for i in range(0, len(state), 3):
            if node := self._children.get(state[i] << 8 | byte):
                prev_token = state[i + 1]
                tokens_since = state[i + 2]
                token = self._token_at[node]
                if last_token == NO_TOKEN != token:
                    if prev_token == NO_TOKEN or self._stay_apart(prev_token, token):
                        last_token, delta = token, 1 - tokens_since
                if node in self._inner_nodes:
                    next_state += node, prev_token, tokens_since
        for i in range(2, len(next_state), 3):
            next_state[i] += delta
        next_state += 0, last_token, 0
        return next_state, delta

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the token boundary, undoing merges latest first."""
        limit = len(self._halves)
        while self._merged.get((left, right), limit) >= limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                limit, left = left, self._halves[left][1]
            else:
                # Ties go to the leftmost merge, which is the one that crosses the boundary.
                limit, right = right + 1, self._halves[right][0]
        return False


def load_automata(definition: bytes) -> tuple[WordSplitter, MergeCounter]:
    """The machines for a ``tokenizers`` JSON file. Anything but plain byte-level BPE is refused."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    if not is_plain_byte_bpe(config):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")

    # Tokenizer files encode printable bytes as themselves and the rest as code points from 256 up.
    printable = {
        code_point for code_point in map(ord, ByteLevel.alphabet()) if code_point < 256
    }
    byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 256))
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("each merge must come after those that make its halves")
    return WordSplitter([token["content"] for token in added_tokens]), MergeCounter(
        merges
    )
