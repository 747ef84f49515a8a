"""Filter audit, address rules and resampling on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from kerbside.llm import filter_audit, resampling, url_rules
from kerbside.llm.url_rules import Rule

DOCS = "doc_id long, text string, source string, n int, failed string, rank string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], DOCS)


# ---------------------------------------------------------------- filter audit

def long_text(seed: int, words: int = 220) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


AUDITED = [
    (1, long_text(1), "a"), (2, long_text(1), "b"), (3, long_text(1), "a"), (3, long_text(1), "a"),
    (4, None, "a"), (5, "", None), (6, "", ""), (7, "word " * 300, "b"), (8, long_text(2).upper(), "b"),
    (9, long_text(3) + " 100%", None), (10, "A\tB\u00a0C $", "a"), (None, long_text(1), "a"), (None, "", "a"),
    (11, long_text(4, 300_000), "long"), (12, "same\x0bsame " * 150, "b"), (13, "same\x0bsame " * 150, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 1, 0), (7, 0, 1), (8, None, 1), (13, 1, None), (99, 1, 1), (None, 1, 1)]


def audit_by_hand(rows, labels):
    """Every order run step by step over the documents themselves."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    items = []
    for number, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": number is not None and any(i is not None and i < number and (t or "") == text for i, t, _ in rows),
        }
        items.append((source or "", number, {f for f, failed in fails.items() if failed}))
    out, shares = {}, Counter()
    for part in {p for p, _, _ in items}:
        for order in permutations("ABCDE"):
            left = [(i, fails) for p, i, fails in items if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails for _, fails in everyone) - len(gone),
                    sum(fails == {name} for _, fails in everyone), sum(i in good for i in gone), sum(i in toxic for i in gone),
                ]
                shares[part, name] += len(gone)
    return {key: [*counts, shares[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_audit(documents(spark, AUDITED), labels).collect()
    found = {(r.part, r.filter_order, r.step): [*[r[c] for c in filter_audit.COUNTS], r.shapley] for r in rows}
    assert len(rows) == len(found) and found == audit_by_hand(AUDITED, LABELS)


def test_filter_audit_of_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(documents(spark, []), labels).count() == 0


# ---------------------------------------------------------------- address rules

ADDRESSES = {
    "http://www.net.example.net/en/1?x=/de/": ("www.net.example.net", "/en/1", "example.net/en/", "allow"),
    "https://EXAMPLE.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "http://a.example.com/de/x#top": ("a.example.com", "/de/x", "example.com/de/", "block"),
    "http://example.org/x/y.net/": ("example.org", "/x/y.net/", None, "allow"),
    "ftp://x.net": ("x.net", "", None, "allow"),
    "ftp://x.net?/": ("x.net", "", None, "allow"),
    "x.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "a://b://c.net/": ("b:", "//c.net/", None, "allow"),
    "http://ÄB.net/" + "é" * 50_000: ("Äb.net", "/" + "é" * 50_000, "net/", "block"),
}


def test_address_rules(spark):
    pages = spark.createDataFrame([(i, url, "r", "h") for i, url in enumerate(ADDRESSES)], "page_id long, url string, rule string, host string")
    pages = pages.union(pages.where("page_id = 0"))
    found = sorted(map(tuple, url_rules.judged(pages, url_rules.RULES).collect()))
    expected = [(i, *result) for i, result in enumerate(ADDRESSES.values())]
    assert found == [expected[0], *expected]
    assert url_rules.judged(pages.limit(0), url_rules.RULES).count() == 0


def test_many_address_rules_equal_matching_one_by_one():
    rng = random.Random(3)
    rules = [*url_rules.RULES, Rule("allow", "a.b", "/x/*/y"), Rule("block", "b", "/x/**/y")]
    rules += [Rule("block", f"host{i}.example.com", f"/p{i % 7}/") for i in range(60)]
    ranked = sorted(rules, key=lambda rule: (-len(rule.text), -len(rule.host)))
    addresses = []
    for _ in range(3000):
        host = rng.choice(["", "www.", "m.x.", "bad"]) + rng.choice(rules).host
        addresses.append((host, rng.choice(rules).path.replace("*", rng.choice("q/")) + rng.choice(["", "en/", "/x.net/en/"])))

    def fits(rule, host, path):
        pattern = re.escape(rule.path).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
        return (host == rule.host or host.endswith("." + rule.host)) and re.match(pattern, path)

    found = url_rules.GlobAutomaton([f"*.{r.host}{r.path}**" for r in ranked]).first_matches([f".{h}{p}".encode() for h, p in addresses])
    assert found.tolist() == [next((i for i, r in enumerate(ranked) if fits(r, *a)), len(ranked)) for a in addresses]


# ---------------------------------------------------------------- resampling

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features_by_hand(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of words."""
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def draws_by_hand(rows, target, longest, min_words, percent):
    features = [features_by_hand(text, longest) for _, text, _ in rows]
    own, other = Counter(b for _, f in features for b in f), Counter(b for t in target for b in features_by_hand(t, longest)[1])
    s, t = sum(own.values()), sum(other.values())
    gain = {b: math.floor(1000 * math.log((other[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in own}
    out, chance = [], []
    for (number, _, _), (words, found) in zip(rows, features):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = None
        if number is not None:
            h = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if words >= min_words:
                chance.append((-score, number, len(found)))
        out.append([number, len(found), weight, score, None])
    for rank, (score, number, size) in enumerate(sorted(chance)[: len(chance) * percent // 100], 1):
        next(row for row in out if row[0] == number and row[1] == size and row[4] is None)[4] = rank
    return out


def nulls_last(row):
    return tuple((value is None, value) for value in row)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    rng = random.Random(5)
    vocabulary = ["Bus", "late", "STOP", "é7", "中文", "x" * 64, "y" * 65, "z" * 200, "line", "q"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(120)]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    rows += [(200, None, None), (201, "", "s"), (202, "only one " * 5, "s"), (3, texts[3], "s"), (None, "no id " * 20, "s")]
    rows += [(203, "long " * 400_000, "s"), (204, "w" * 300_000, "s")]
    target = ["late bus, late line", None, "Stop q q"]
    found = resampling.resampled(
        documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest, min_words=10, percent=30
    )
    expected = sorted(map(tuple, draws_by_hand(rows, target, longest, 10, 30)), key=nulls_last)
    assert sorted((tuple(row)[:5] for row in found.collect()), key=nulls_last) == expected


def test_resampling_of_no_documents(spark):
    none = documents(spark, [])
    assert resampling.resampled(none, none).count() == 0


@pytest.mark.parametrize("part_bytes", [50, 1 << 20])
def test_feature_buckets_do_not_depend_on_the_parts(monkeypatch, part_bytes):
    monkeypatch.setattr(resampling, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aBc9é中 ,.-\n😀zZ", k=rng.randint(0, 60))) for _ in range(300)] + ["", None, "q" * 1000 + " ab", "", "abc", "def"]
    found = Counter()
    for rows, buckets, _ in resampling.Features(3, 10_000).of(pa.array(texts)):
        found.update(zip(rows.tolist(), buckets.tolist()))
    assert found == Counter((i, b) for i, text in enumerate(texts) for b in features_by_hand(text, 3)[1])
