"""Allow and block rules for web addresses, all matched at once by one bit-parallel automaton.

A rule such as ``example.net/en/`` stands for the glob ``*.example.net/en/**``
over the canonical address: a full stop, the host, the path. ``*`` is any text
without a slash and ``**`` any text. Every character of every glob
has one bit in a row of 64-bit words, and reading one byte of an address
moves the bits of all globs together (Shift-And). The automaton reads a
batch of addresses side by side, so its cost depends on their
length and on the number of words, not on the number of rules that could fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value

ship_by_value(__name__)

# After the first "://": the host up to a slash, "?" or "#", then the path up to "?" or "#".
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SLASH = ord("/")


class Rule(NamedTuple):
    """Addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def judged(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row; ``rule`` is the longest one that fits.

    Of equally long rules the one with the longer host counts, then the
    first. An address that no rule fits has no rule and the verdict
    ``otherwise``; so has a null address or one without "://", whose host and
    path are empty. Only the letters A to Z of a host are lower-cased.
    """
    part = {name: F.coalesce(F.regexp_extract("url", ADDRESS, i), F.lit("")) for i, name in enumerate(["host", "path"], 1)}
    host = F.translate(part["host"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ranked = sorted(rules, key=lambda rule: (-len(rule.text), -len(rule.host)))
    automaton = GlobAutomaton([f"*.{rule.host}{rule.path}**" for rule in ranked])
    names = pa.array([rule.text for rule in ranked] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in ranked] + [otherwise])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            addresses = [f".{h}{p}".encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            best = pa.array(automaton.first_matches(addresses))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(best), verdicts.take(best)], [*batch.schema.names, "rule", "verdict"])

    addresses = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), part["path"].alias("path"))
    return addresses.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


class GlobAutomaton:
    """Finds the first of several globs that fits a whole text; ``*`` stops at slashes, ``**`` does not."""

    def __init__(self, globs: list[str]):
        self.count = len(globs)
        tokens = [_tokens(glob) for glob in globs]
        size = sum(len(t) + 1 for t in tokens)
        # Bit 0 of a glob: nothing read yet. Bit i: its first i characters or wildcards are read.
        step, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        start, end = np.zeros(size, bool), np.zeros(size, bool)
        free = np.zeros(size, bool)
        self.glob_of_bit = np.full(-(-size // 64) * 64, self.count)
        at = 0
        for number, parts in enumerate(tokens):
            start[at] = True
            for place, part in enumerate(parts, at + 1):
                if isinstance(part, int):
                    step[part, place] = True
                else:  # a wildcard is passed at no cost, and stays while bytes suit it
                    free[place] = True
                    stay[:, place] = True
                    stay[SLASH, place] = part == "**"
            at += len(parts)
            end[at] = True
            self.glob_of_bit[at] = number
            at += 1
        self.step, self.stay = _packed(step), _packed(stay)
        self.free, self.end = _packed(free[None])[0], _packed(end[None])[0]
        self.start = self._passed(_packed(start[None]))[0]
        # Once only final "**" bits are set, the rest of a text changes nothing.
        self.settled = _packed((end & stay.all(axis=0))[None])[0]

    def _passed(self, bits: np.ndarray) -> np.ndarray:
        """``bits`` with the wildcard after each of them begun (two wildcards never follow each other)."""
        return bits | (_shifted(bits) & self.free)

    def first_matches(self, texts: list[bytes]) -> np.ndarray:
        """Number of the first glob that fits each text, or the number of globs if none does."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.repeat(self.start[None], len(texts), axis=0)
        reading = np.flatnonzero(lengths)
        place = 0
        while len(reading):
            byte = data[begins[reading] + place]
            bits = state[reading]
            bits = self._passed((_shifted(bits) & self.step[byte]) | (bits & self.stay[byte]))
            state[reading] = bits
            place += 1
            reading = reading[(lengths[reading] > place) & (bits & ~self.settled).any(axis=1)]
        return self._first(state & self.end)

    def _first(self, ends: np.ndarray) -> np.ndarray:
        """Glob of the lowest bit of each row."""
        word = (ends != 0).argmax(axis=1)
        bits = ends[np.arange(len(ends)), word]
        lowest = bits & (~bits + np.uint64(1))
        place = np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64)
        return np.where(bits == 0, self.count, self.glob_of_bit[word * 64 + place])


def _tokens(glob: str) -> list[int | str]:
    """Bytes and wildcards of a glob."""
    out: list[int | str] = []
    for i, literal in enumerate(glob.split("*")):
        if i and out and isinstance(out[-1], str):
            out[-1] = "**"
        elif i:
            out.append("*")
        out.extend(literal.encode())
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, first value in the lowest bit."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8").astype(np.uint64)


def _shifted(bits: np.ndarray) -> np.ndarray:
    """Every row moved up by one bit, across its words."""
    up = bits << np.uint64(1)
    up[:, 1:] |= bits[:, :-1] >> np.uint64(63)
    return up


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules above, applied to the address of every page."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
