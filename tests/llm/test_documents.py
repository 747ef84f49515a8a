"""Document operators on small made-up texts, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kerbside.llm import line_dedup, near_dedup, packing, pieces, pseudonyms, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, key string, runs int"
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")


def table(spark, texts, start=0):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, None, "k", 1) for i, t in enumerate(texts, start)], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words)]


def sentences(seed: int, count: int) -> str:
    words = prose(seed, count * 10)
    return " ".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, len(words), 10))


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    """Smallest id reachable by weighted similarities of at least 0.8."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"\w+", text.lower())
        sets[i] = Counter(tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))) if words else Counter()
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            total = sum((sets[i] | sets[j]).values())
            if i < j and total and sum((sets[i] & sets[j]).values()) >= 0.8 * total:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("block_texts", [512, 4])
def test_near_duplicates_equal_brute_force(spark, block_texts):
    base = prose(1, 120)
    texts = [" ".join(base), " ".join(base), None, "", "one two", "One, two!", "the " * 300, "the " * 280, "the " * 90]
    for seed in range(14):
        edited = list(base)
        for place in random.Random(seed).sample(range(120), 1 + seed % 3):
            edited[place] = f"edit{seed}"
        texts.append(" ".join(edited))
    texts += [" ".join(prose(seed, 80)) for seed in range(50, 60)]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts), block_texts=block_texts).collect()}
    assert found == brute_force_classes({i: t or "" for i, t in enumerate(texts)})


def test_near_duplicate_rows_that_repeat_or_lack_an_id(spark):
    docs = table(spark, ["a b c d e f"]).union(table(spark, ["a b c d e f"])).union(table(spark, ["x y z"], 5))
    docs = docs.union(spark.createDataFrame([(None, "a b c d e f", None, None, None)], SCHEMA))
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 5]
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_different_texts_that_share_an_id_are_kept(spark):
    texts = [" ".join(prose(seed, 60)) for seed in range(4)]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (8, texts[2]), (8, texts[0] + " end"), (9, texts[3]), (3, texts[3])]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(7, texts[0]), (7, texts[1]), (8, texts[2]), (3, texts[3])])


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    found = near_dedup.signatures([(keys, a), (keys, b)], 4096)
    assert np.isfinite(found).all()
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def words_left(texts: list[str], run_words: int) -> list[str]:
    """Brute force: every word goes that is part of ``run_words`` words in a row which stand earlier."""
    seen, left = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for i in range(len(words) - run_words + 1):
            run = tuple(words[i : i + run_words])
            if run in seen:
                gone.update(range(i, i + run_words))
            seen.add(run)
        left.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return left


def test_repeated_passage_is_cut_wherever_it_was_pasted(spark):
    passage = sentences(1, 7)
    texts = [
        sentences(2, 5) + "\n" + passage + "\n" + sentences(3, 3),
        " ".join(prose(4, 12)) + " " + passage + " " + " ".join(prose(5, 12)),
        sentences(6, 8), None, "", passage, sentences(7, 2) + "\nAll rights reserved.", sentences(8, 2) + "\nAll rights reserved.",
    ]
    docs = table(spark, texts)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [got[i] for i in (0, 2, 3, 4, 6, 7)] == [texts[i] for i in (0, 2, 3, 4, 6, 7)]
    assert got[5] == ""
    assert got[1].split() == prose(4, 12) + prose(5, 12)
    left = {r.doc_id for r in line_dedup.without_repeats(docs).collect()}
    assert left == {0, 1, 2, 3, 4, 6, 7}
    assert line_dedup.without_repeated_lines(table(spark, [])).count() == 0


def test_cut_texts_equal_brute_force(spark):
    """Passages of one to four sentences, pasted mid-line between texts of their own."""
    rng = random.Random(3)
    shapes = [(1, 80), (2, 40), (3, 30), (4, 25), (1, 51), (1, 20)]
    passages = []
    for n in range(24):
        count, length = shapes[n % len(shapes)]
        words = prose(100 + n, count * length)
        passages.append(" ".join(" ".join(words[i : i + length]) + "." for i in range(0, len(words), length)))
    texts = []
    for n in range(72):
        parts = [" ".join(prose(1000 + 3 * n + k, rng.randint(0, 90))) for k in range(3)]
        texts.append(f"{parts[0]} {passages[n % 24]}\n{parts[1]}  {passages[rng.randrange(24)]} {parts[2]}")
    texts.append("word " * 5_000)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    left = words_left(texts[:-1], 47)
    # A run may take along the word beside it, once in 256 times.
    close = [i for i, text in enumerate(left) if 0 <= len(text.split()) - len(got[i].split()) <= 1]
    assert len(close) == len(left) and sum(got[i].split() == text.split() for i, text in enumerate(left)) >= 70
    assert set(got[72].split()) == {"word"} and len(got[72].split()) < 47


def test_repeats_are_cut_in_scripts_without_blanks(spark):
    rng = random.Random(5)
    passage, *others = ["".join(chr(rng.randint(0x4E00, 0x9FA0)) + "\u3002" * (i % 12 == 11) for i in range(n)) for n in (144, 60, 70, 80)]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, [others[0] + passage, others[1] + passage + others[2]])).collect()}
    assert got == {0: others[0] + passage, 1: others[1] + others[2]}


def test_words_around_fingerprints_are_compared_as_binaries(spark):
    docs = table(spark, [" ".join(prose(9, 200))])
    types = dict(line_dedup._fingerprints(docs).dtypes)
    assert types["before"] == types["after"] == "binary"
    full = bytes(range(200, 232))
    pairs = [(full[:n] + b"x" * (32 - n), full[:m]) for n in (0, 1, 15, 16, 31, 32) for m in (0, 7, 31, 32)]
    rows = spark.createDataFrame([(bytearray(a), bytearray(b)) for a, b in pairs], "one binary, other binary")
    for row in line_dedup._with_shared(rows, "one", "other").collect():
        assert row.shared_one == len(os.path.commonprefix([bytes(row.one), bytes(row.other)]))


def test_encoder_matches_new_words_in_small_parts():
    with open(os.path.join(VOCABULARY, "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.Encoder(pieces.Pieces(file.read()))
    text = " ".join(prose(8, 120_000))
    tracemalloc.start()
    encoder.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * len(text)


def test_pieces_and_counts_equal_the_library(spark, sf0001):
    path = os.path.join(VOCABULARY, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["", None, " ", "  two  spaces\n\ttab ", "a" * 300, "日本語 العربية 𝒳²₃", "x_{i} __init__ don't 3.14 www.example.com", "é é"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = table(spark, texts)
    rows = pieces.encoded(docs, path)
    expected = {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: list(r.ids) for r in rows.collect()} == expected
    assert {r.doc_id: r.text for r in pieces.decoded(rows, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()} == {i: len(x) for i, x in expected.items()}


def test_encoded_documents_come_with_their_decoded_text(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    rows = pieces.encoded_documents(spark, odd).select("doc_id", "text")
    assert rows.exceptAll(docs).count() == docs.exceptAll(rows).count() == 0


def test_words_encoded_together_have_the_ids_they_have_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    plain = ["don't", "\u0301e", "Ünïcode,", "42nd", "<|end", "oftext|>", "...", "\u200b"]
    for some in (plain, [*plain, "a<|endoftext|>b"], ["one"]):
        assert words._encoded_words(some) == words._encoded(some)


def test_words_that_differ_in_case_and_marks_are_encoded_once():
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    rng = random.Random(11)
    # Made-up texts of letters, marks and blanks that tokenizers treat in special ways.
    odd = "abzAZ09'''strevmld<|>&_-.,!  \t\n\r\x0b\x0c\x1c\x1f\x7f\x85\xa0éÉßÄ×÷µªº²İΣςŁǅ\u0301\u0308日ก\u200b😀ẞŉ"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["DON'T we'LL", "a<|endoftext|>b <|ENDOFTEXT|>", "", None]
    library = Tokenizer.from_file(path)
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(words.of_each(pa.array(texts))) == expected
    words.known_parts.clear()
    list(words.of_each(pa.array(["Omnibus, omnibus. (OMNIBUS) omnibus\nÉté été"])))
    assert set(words.known_parts) == {"omnibus", ",", ".", "(", ")", "été"}


def test_packing_keeps_every_token_and_limit(spark):
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    texts = [None, "", "<|endoftext|> it's x\x1cy", *(" ".join(prose(i, 7 * i + 1)) for i in range(60)), " ".join(prose(99, 900))]
    rows = packing.packed(table(spark, texts), path, tokens=256, documents=5, group_pieces=40).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for s in range(0, len(ids), 256)
        ]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0] + [r.length for r in own])[:-1])
        assert len(own) <= 5 and sum(r.length for r in own) <= 256
    assert packing.packed(table(spark, []), path).count() == 0


def test_pseudonyms_keep_format_and_turn_back(spark):
    # Made-up personal data.
    text = (
        "mail jo.doe-7@example.com, +1 (415) 555-2671, card 4539 1488 0343 6467, host 70.123.182.155, born 1984-02-29,"
        ' password=e3b3ed3cc8548923d6, account DE89370400440532013000, ssn 123-45-6789; Version 2.0, 4111111111111112, 2024-13-45'
    )
    there, count = pseudonyms.Pseudonyms(b"k").replaced(text)
    assert count == 8 and there.startswith("mail ") and "@example.com, +1 (" in there
    assert there.endswith("; Version 2.0, 4111111111111112, 2024-13-45")
    assert not set(re.findall(r"\S*\d\S{3,}", text.split(";")[0])) & set(re.findall(r"\S*\d\S{3,}", there.split(";")[0])) - {"4539"}
    assert pseudonyms.Pseudonyms(b"k", forward=False).replaced(there)[0] == text
    docs = table(spark, [text, f"again {text}", None, "", "clean 12 words"])
    rows = pseudonyms.pseudonymised(docs, b"k")
    got = {r.doc_id: r.text for r in rows.collect()}
    assert rows.columns == docs.columns
    assert got == {0: there, 1: f"again {there}", 2: None, 3: "", 4: "clean 12 words"}


@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005"])
def test_card_numbers_beside_other_numbers(card):
    # Made-up card numbers with security codes, expiry dates and numbers around them.
    for around in ("{} 123", "{} 12/27", "{} 12/27 123", "123 {}", "no. 42 17 {} 99", "+1 {}", "{} 12/31/2027", "{} 415-555-2671", "415-555-2671 {}"):
        for key in (b"a", b"b", b"c", b"d", b"e", b"f", b"g", b"h"):
            text = around.format(card)
            there, count = pseudonyms.Pseudonyms(key).replaced(text)
            assert count >= 1 and card not in there and len(there) == len(text)
            assert pseudonyms.Pseudonyms(key, forward=False).replaced(there) == (text, count)
    listed = "years 1999 2000 2001 2002 2003 2004 2005 2006 2007 2008"
    assert pseudonyms.Pseudonyms(b"k").replaced(listed) == (listed, 0)


@pytest.mark.parametrize("text, value", [
    ("Password: hunter2222", "hunter2222"), ("API_KEY=a1b2c3d4e5", "a1b2c3d4e5"), ("AWS_SECRET_ACCESS_KEY=wJalr/K7MD+bPx", "wJalr/K7MD+bPx"),
    ("call 415 555 2671 now", "415 555 2671"), ("call 0171 1234567 now", "0171 1234567"), ("SSN 123 45 6789.", "123 45 6789"),
    ("host 2001:db8::1 is up", "2001:db8::1"), ("born 14 March 1984.", "14 March 1984"),
])
def test_other_spellings_of_personal_data(text, value):
    # Made-up values.
    there, count = pseudonyms.Pseudonyms(b"k").replaced(text)
    assert count == 1 and value not in there and there.split(value[0])[0][:4] == text[:4]
    assert pseudonyms.Pseudonyms(b"k", forward=False).replaced(there) == (text, 1)


def test_values_that_only_look_personal_stay():
    for text in ("at 12:30:45 or 10:20", "a::b", "31 February 1984", "100 200 3000", "0.171 1234567"):
        assert pseudonyms.Pseudonyms(b"k").replaced(text) == (text, 0)


def test_long_runs_of_letters_and_digits_take_little_time():
    text = "image " + "iVBORw0KGgoAAAANSUhEUgAAAAUA" * 40_000
    start = time.process_time()
    assert pseudonyms.Pseudonyms(b"k").replaced(text) == (text, 0)
    assert time.process_time() - start < 2


def test_toxicity_learns_misspellings_and_quotations(spark):
    # Made-up labels: texts with the insult "grobnik" are toxic.
    texts = [" ".join(prose(i, 40) + (["grobnik"] if i % 5 == 0 else []) + prose(i + 1000, 10)) for i in range(200)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    filler = " ".join(prose(5000, 30))
    new = [f"{filler} grobnik {filler}", f"{filler} gr0bnik {filler}", f'{filler} called "grobnik" {filler}', filler, None, ""]
    scores = {r.doc_id: r.score for r in toxicity.scored(table(spark, new), model).collect()}
    assert scores[0] >= 0.5 and scores[1] >= 0.5
    assert max(scores[i] for i in (2, 3, 4, 5)) < 0.5
    assert {r.doc_id for r in toxicity.without_toxic(table(spark, new), model).collect()} == {2, 3, 4, 5}
    assert toxicity.fit(docs, labels.where("toxic = 0")).entries == {}


def test_clean_words_that_begin_like_an_insult_are_no_abuse(spark):
    # Made-up labels: insults begin with "grobn"; "grobnit" and "grocer" stand in clean texts only.
    insults = ["grobnik", "grobnal", "grobnus"]
    texts = [" ".join(prose(i, 40) + ([insults[i // 5 % 3]] if i % 5 == 0 else ["grobnit"] * (i % 50 == 1)) + prose(i + 1000, 10)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    filler = " ".join(prose(5000, 30))
    new = [f"{filler} {word} {filler}" for word in ("grobnit", "grocer", "grobnik", "grobnish")]
    scores = {r.doc_id: r.score for r in toxicity.scored(table(spark, new), model).collect()}
    assert max(scores[0], scores[1]) < 0.5 <= min(scores[2], scores[3])


def test_toxicity_finds_misspellings_of_inflected_insults(spark):
    # Made-up labels: texts with an insult that begins with "grobn" are toxic.
    insults = ["grobnik", "grobniks", "grobnical"]
    texts = [" ".join(prose(i, 40) + ([insults[i // 5 % 3]] if i % 5 == 0 else []) + prose(i + 1000, 10)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    trie = toxicity.Trie(toxicity.fit(table(spark, texts), labels).entries)
    assert [trie.kind(w) for w in ("grobnik", "grobnicle", "gr0bnik", "grabniks", "table")] == [
        toxicity.EXACT, toxicity.EXACT, toxicity.MISSPELLED, toxicity.MISSPELLED, 0,
    ]


def test_toxicity_learns_a_wide_vocabulary_of_insults(spark):
    # Made-up labels: each of 100 insults stands in 8 of 800 toxic texts, and one toxic text has 30 copies.
    insults = [first + second + "uvwxy" for first in "klmnopqrst" for second in "klmnopqrst"]
    texts = [" ".join(prose(i, 12) + [insults[i % 100]]) for i in range(800)] + ["wolkig morgenrot"] * 30
    texts += [" ".join(prose(i, 12)) for i in range(2000, 3200)]
    labels = spark.createDataFrame([(i, int(i < 830)) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    trie = toxicity.Trie(model.entries)
    assert sum(trie.kind(word) == toxicity.EXACT for word in insults) == len(insults)
    assert trie.kind("wolkig") == trie.kind("morgenrot") == 0


def test_toxicity_on_held_out_documents(spark, sf001):
    rows = toxicity.toxicity_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    held = rows.where("held_out and toxic is not null").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
