"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, addresses on the network, e-mail names, bank
and social-security numbers, dates and keys are found by pattern and
checked (check digits, ranges, the calendar). Each is then permuted within
its own format by a keyed Feistel network: a date becomes another date, a
card number another valid card number of the same issuer. The same value
gets the same pseudonym in every document, so records stay linked, and the
holder of the key can turn it back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside._shipping import ship_by_value

ship_by_value(__name__)

ROUNDS = 8
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099

PHONE = r"""(?<![\w.])(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}
        |\([0-9]{3}\)[ ]?[0-9]{3}-[0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|[2-9][0-9]{2}[ ][2-9][0-9]{2}[ ][0-9]{4}
        |0[1-9][0-9]{1,3}[ /-][0-9]{5,8})(?![\w]|[ -][0-9])"""
MONTHS = "January February March April May June July August September October November December".split()
PATTERN = re.compile(
    r"""
      (?P<email>(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    | (?P<secret>(?<![A-Za-z])(?i:password|passwd|token|secret|(?:api|access|private)[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[A-Za-z0-9_/+.-]{8,})
    | (?P<access>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)
    | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    | (?<![\w.])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![\w-])
    | (?<![\w.])(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![\w]|\.[0-9])
    | (?<![\w.:])(?P<ip6>(?:[0-9A-Fa-f]{1,4}:){1,7}(?::?[0-9A-Fa-f]{1,4}|:)(?::[0-9A-Fa-f]{1,4}){0,6})(?![\w:])
    | (?<![\w.-])(?P<written>[0-9]{1,2}[ ](?:""" + "|".join(MONTHS) + r""")[ ][0-9]{4})(?![\w-])
    | (?<![\w.-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:(?<=[Ss][Ss][Nn][ ])|(?<=[Ss][Ss][Nn]:[ ]))[0-9]{3}[ ][0-9]{2}[ ][0-9]{4})(?![\w-])
    | (?<![\w.])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![\w])
    | """ + PHONE,
    re.VERBOSE,
)
PHONE_PATTERN = re.compile(PHONE, re.VERBOSE)
# How card numbers are written. Among other numbers only these count, or every tenth part of a list of numbers would.
CARD_LAYOUT = re.compile(
    r"[0-9]{13,19}|(?=2[2-7]|[3-6]|81)[0-9]{4}([ -])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}\1[0-9]{4}(?:\1[0-9]{4})?(?:\1[0-9]{1,3})?)"
)
# Every pattern needs a digit, an @ sign or a named secret.
CANDIDATE = re.compile(r"[0-9@]|(?i:password|passwd|token|secret|key)[\"']?\s*[=:]")


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and other columns stay as they are.

    Texts without such data, null and empty texts do not change.
    """
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            texts = pa.array([names.replaced(t.as_py())[0] for t in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def pseudonym_report(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_replaced) of every row, with the text after replacement."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            texts, counts = zip(*(names.replaced(t.as_py()) for t in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(replace, "doc_id long, text string, n_replaced long")


def session_key(spark: SparkSession) -> bytes:
    """The secret in ``kerbside.pseudonym.key``; without one, a fixed public key, which hides nothing from who knows it."""
    return (spark.conf.get("kerbside.pseudonym.key", None) or "kerbside").encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonym_report(spark.read.parquet(f"{data_dir}/documents.parquet"), session_key(spark))


class Pseudonyms:
    """Keyed permutations of formatted values; ``forward=False`` turns pseudonyms back."""

    def __init__(self, key: bytes, forward: bool = True):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.forward = forward

    def replaced(self, text: str | None) -> tuple[str | None, int]:
        """The text with its personal data replaced, and how many values that were."""
        if not text or not CANDIDATE.search(text):
            return text, 0
        found, rejected = self._found(text)
        if rejected:
            self._keep_rejected(text, found, rejected)
        out, done = [], 0
        for start, end, _, value in found:
            out += [text[done:start], value]
            done = end
        return "".join(out) + text[done:], len(found)

    def _found(self, text: str) -> tuple[list[tuple[int, int, str, str]], list[tuple[int, int]]]:
        """(start, end, kind, replacement) of all values, and the places of longer numbers that are no cards.

        Where a match is no valid value, the search goes on at the next
        space inside it, as the value may stand behind another number.
        """
        found, rejected = [], []
        at = inside = 0
        while match := PATTERN.search(text, at):
            start, end, kind = match.start(), match.end(), match.lastgroup
            if kind == "card":
                kind, end = self._card_or_phone(text, start, end, start < inside, rejected)
            value = getattr(self, kind)(text[start:end]) if kind else None
            if value is None:
                inside = max(inside, match.end())
                at = text.find(" ", start, match.end()) + 1 or match.end()
            else:
                found.append((start, end, kind, value))
                at = end
        return found, rejected

    @staticmethod
    def _card_or_phone(text: str, start: int, end: int, inside: bool, rejected: list[tuple[int, int]]) -> tuple[str | None, int]:
        """Kind and end of the value at ``start``: the longest valid card up to ``end``, or else a phone number."""
        ends = [end] + [start + m.start() for m in re.finditer("[ -]", text[start:end])][::-1]
        for stop in ends:
            if (stop == end and not inside) or CARD_LAYOUT.fullmatch(text, start, stop):
                if _is_card(text[start:stop]):
                    return "card", stop
                rejected.append((start, stop))
        phone = PHONE_PATTERN.match(text, start)
        return ("phone", phone.end()) if phone else (None, end)

    def _keep_rejected(self, text: str, found: list[tuple[int, int, str, str]], rejected: list[tuple[int, int]]) -> None:
        """Change replacements again while they turn a longer number into a valid card, so that they can be turned back."""
        state = list(text)
        for n in range(len(found)) if self.forward else reversed(range(len(found))):
            start, end, kind, value = found[n]
            near = [(a, b) for a, b in rejected if a < end and start < b]
            if not near:
                continue

            def fits(value: str) -> bool:
                if len(value) != end - start:
                    return False
                state[start:end] = value
                return not any(_is_card("".join(state[a:b])) for a, b in near)

            while not fits(value):
                value = getattr(self, kind)(value)
            found[n] = (start, end, kind, value)

    def permuted(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda v: True) -> int:
        """Another valid number below ``size``: a balanced Feistel network, walked until it lands on one."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS) if self.forward else reversed(range(ROUNDS)):
                if self.forward:
                    left, right = right, left ^ self._noise(right, turn, kind, size) & mask
                else:
                    left, right = right ^ self._noise(left, turn, kind, size) & mask, left
            value = left << half | right
            if value < size and valid(value):
                return value

    def _noise(self, value: int, turn: int, kind: str, size: int) -> int:
        message = f"{kind} {size} {turn} {value}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=64).digest(), "little")

    def characters(self, text: str, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """Every character replaced by one of its own alphabet; others stay."""
        sets = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, alphabet in zip(text, sets):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value = self.permuted(value, size, kind)
        out = []
        for alphabet in reversed(sets):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        """The name in front of the @ changes; the domain stays."""
        name, at, domain = text.partition("@")
        return self.characters(name, "email") + at + domain

    def secret(self, text: str) -> str:
        start = re.match(r"[A-Za-z_-]+[\"']?\s*[=:]\s*[\"']?", text).end()
        value = text[start:]
        alphabets = (HEX,) if set(value) <= set(HEX) else (DIGITS, LOWER, UPPER)
        return text[:start] + self.characters(value, "secret", alphabets)

    def access(self, text: str) -> str:
        return text[:4] + self.characters(text[4:], "access", (UPPER + DIGITS,))

    def iban(self, text: str) -> str | None:
        """Digits of a valid account number change, and its check digits with them."""
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _iban_remainder(plain) != 1:
            return None
        body = self.characters(plain[4:], "iban")
        check = 98 - _iban_remainder(plain[:2] + "00" + body)
        return _laid_out(plain[:2] + f"{check:02d}" + body, text)

    def date(self, text: str) -> str | None:
        """Another day from 1900 to 2099, written the same way; day-first where only that is a date."""
        parts = re.split(r"[-/.]", text)
        orders = [(0, 1, 2)] if "-" in text else [(2, 1, 0)] if "." in text else [(2, 0, 1), (2, 1, 0)]
        for year, month, day in orders:
            try:
                number = dt.date(int(parts[year]), int(parts[month]), int(parts[day])).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if not 0 <= number < DAYS:
                return None
            # A day up to 12 could be read as a month: such dates change among themselves.
            swapped = (year, month, day) != orders[0]
            valid = (lambda v: dt.date.fromordinal(v + FIRST_DAY).day > 12) if swapped else (lambda v: True)
            new = dt.date.fromordinal(self.permuted(number, DAYS, f"date {swapped}", valid) + FIRST_DAY)
            wide = "-" in text or all(len(p) > 1 for p in parts)
            for place, part in ((year, new.year), (month, new.month), (day, new.day)):
                parts[place] = f"{part:02d}" if wide else str(part)
            return re.search(r"[-/.]", text)[0].join(parts)
        return None

    def written(self, text: str) -> str | None:
        """A date with the name of its month becomes another one."""
        day, month, year = text.split(" ")
        try:
            number = dt.date(int(year), MONTHS.index(month) + 1, int(day)).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if day[0] == "0" or not 0 <= number < DAYS:
            return None
        new = dt.date.fromordinal(self.permuted(number, DAYS, "written") + FIRST_DAY)
        return f"{new.day} {MONTHS[new.month - 1]} {new.year}"

    def ip6(self, text: str) -> str | None:
        """Digits and letters of an address change each among themselves."""
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return None
        return self.characters(text, "ip6", (DIGITS, "abcdef", "ABCDEF"))

    def ip(self, text: str) -> str | None:
        """Another address; 0.x and everything from 224.x on are no hosts."""
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255 or not 0 < parts[0] < 224 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
            return None
        value = self.permuted(int.from_bytes(bytes(parts)), 1 << 32, "ip", lambda v: 0 < v >> 24 < 224)
        return ".".join(map(str, value.to_bytes(4)))

    def ssn(self, text: str) -> str | None:
        """Another number that could have been issued."""
        plain = re.sub(r"\D", "", text)
        if not _issued(int(plain)):
            return None
        return _laid_out(f"{self.permuted(int(plain), 10**9, 'ssn', _issued):09d}", text)

    def card(self, text: str) -> str | None:
        """The issuer's first digits stay; the last digit is computed anew."""
        plain = re.sub(r"\D", "", text)
        if not _is_card(plain):
            return None
        body = plain[:4] + self.characters(plain[4:-1], "card")
        return _laid_out(body + str(_luhn(body)), text)

    def phone(self, text: str) -> str | None:
        """The country code stays."""
        plain = re.sub(r"\D", "", text)
        if not 8 <= len(plain) <= 15:
            return None
        code = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
        start = len(code[0]) - 1 if code else 1 if text[0] == "+" else 0
        while True:
            # Walked on until it is written like a phone number again, so that it can be turned back.
            plain = plain[:start] + self.characters(plain[start:], "phone")
            if PHONE_PATTERN.fullmatch(new := _laid_out(plain, text)):
                return new


def _laid_out(plain: str, like: str) -> str:
    """Letters and digits of ``plain`` with the separators of ``like``."""
    left = iter(plain)
    return "".join(next(left) if c.isalnum() else c for c in like)


def _luhn(digits: str) -> int:
    """Check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _is_card(text: str) -> bool:
    plain = re.sub(r"\D", "", text)
    return _luhn(plain[:-1]) == int(plain[-1]) and len(set(plain)) > 1


def _iban_remainder(plain: str) -> int:
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _issued(number: int) -> bool:
    area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
