"""Subword pieces of a byte-pair SentencePiece model, and which of them may stand side by side."""

from __future__ import annotations

import re

import sentencepiece

from kerbside._shipping import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
NEVER = float("-inf")


class Pieces:
    """Pieces and scores of a byte-pair model, given as the bytes of its file.

    Texts are read as the model files without a normalisation rule read
    them: one space is put in front, and spaces become visible marks.
    """

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
        plain = [
            i for i in range(len(self.names))
            if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))
        ]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: loaded.get_score(i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(len(self.names)) if loaded.is_byte(i)}
        self.unknown = loaded.unk_id()
        self.longest = max(map(len, self.ids))
        self._words = _parts(self.ids)
        self._runs: dict[str, tuple] = {}
        self._joins: dict[tuple[str, str], bool] = {}

    def words(self, text: str | None) -> list[str]:
        """Parts of a text that no piece spans, spaces not yet marked."""
        return self._words.findall(" " + text.replace(SPACE, " ")) if text else []

    def spelled(self, name: str) -> list[int]:
        """Ids for one piece, or for a character that is no piece: its bytes, or the unknown id."""
        known = self.ids.get(name)
        if known is not None:
            return [known]
        return [self.bytes[b] for b in name.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def side_by_side(self, left: str, right: str) -> bool:
        """What :meth:`stay_apart` says, remembered for every two pieces that were asked for."""
        known = self._joins.get((left, right))
        if known is None:
            known = self._joins[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether byte-pair merging of ``left + right`` ends with exactly these two pieces.

        A byte-pair segmentation is the right one when this holds for every
        two neighbours. The merges inside both pieces are replayed in order
        of score; they stay apart unless a merge across them comes first.
        """
        left_scores, _, ends = self._run(left)
        right_scores, starts, _ = self._run(right)
        i = j = 0
        while True:
            ahead_left = left_scores[i] if i < len(left_scores) else NEVER
            ahead_right = right_scores[j] if j < len(right_scores) else NEVER
            across = self.scores.get(ends[i] + starts[j])
            if across is not None and across > ahead_left and across >= ahead_right:
                return False
            if ahead_left == ahead_right == NEVER:
                return True
            if ahead_left >= ahead_right:
                i += 1
            else:
                j += 1

    def _run(self, name: str) -> tuple[list[float], list[str], list[str]]:
        """Merges of one piece from its characters: scores, and first and last symbol before each and at the end."""
        known = self._runs.get(name)
        if known is not None:
            return known
        symbols = list(name)
        scores, starts, ends = [], [symbols[0]], [symbols[-1]]
        while len(symbols) > 1:
            options = [(-self.scores[x + y], k) for k, (x, y) in enumerate(zip(symbols, symbols[1:])) if x + y in self.scores]
            if not options:
                break
            cost, k = min(options)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            scores.append(-cost)
            starts.append(symbols[0])
            ends.append(symbols[-1])
        self._runs[name] = scores, starts, ends
        return self._runs[name]

    def whole(self, name: str) -> bool:
        """Whether merging reaches this piece from its characters."""
        return self._run(name)[1][-1] == name


def _parts(names) -> re.Pattern:
    """Pattern for the longest parts of a text that pieces may not span.

    In most models no piece mixes letters with other characters, but for a
    few letter-like ones, or holds a space mark after another character.
    """
    letter = re.compile(r"[^\W\d_]")
    bare = [name.lstrip(SPACE) for name in names]
    mixed = [name for name in bare if letter.search(name) and not all(map(letter.match, name))]
    odd = re.escape("".join(sorted({c for name in mixed for c in name if letter.match(c)})))
    if any(SPACE in name for name in bare):
        return re.compile("(?s).+")
    if len(odd) > 40:
        return re.compile(" *[^ ]+| +")
    return re.compile(rf" *[^\W\d_{odd}]+| *(?:[^\w ]|[\d_{odd}])+| +")
