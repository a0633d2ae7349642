"""Byte-level tokens, phrases and source audits against plain versions."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from encore.llm import phrases, source_audit
from encore.llm.byte_bpe import SPLIT, decode_bytes, encode_bytes, read_ranks
from encore.llm.tokens import distinct_spans, equal_spans, span_hashes
from tests.llm.builders import lower, made_documents

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of a few words that recur in many documents, and odd rows."""
    rng = random.Random(5)
    common = ["the", "of", "New", "York", "city", "Café", "x-ray", "naïve", "漢字", "don't", "a"]
    texts = [" ".join(rng.choice(common) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(rng.randrange(5, 60)))
             for _ in range(260)]
    texts += ["New York  city\tNEW york city " * 30, "", None, " \n", "漢字", "the" * 50]
    texts += list(made_documents().values())
    return [(i, x, rng.choice(["en", "en", "fr", None, ""]), rng.choice(["web", "web", "web", "book", "ü", None]), 1, "z")
            for i, x in enumerate(texts)]


def test_long_words_with_equal_rolling_hashes_differ():
    # The sequence and its complement collide in every polynomial hash modulo 2**64.
    bits = [0]
    while len(bits) < 1024:
        bits += [1 - x for x in bits]
    raw = np.frombuffer(bytes(97 + x for x in bits) + bytes(98 - x for x in bits) + b"ab" * 2, np.uint8)
    begin, end = np.array([0, 1024, 2048, 2050, 2052]), np.array([1024, 2048, 2050, 2052, 2052])
    assert len(set(span_hashes(raw, begin, end).tolist())) == 4
    assert distinct_spans(raw, begin, end)[0][2] == distinct_spans(raw, begin, end)[0][3]
    assert equal_spans(raw, begin, end, np.array([1, 1, 3, 3, 4])).tolist() == [False, True, True, True, True]


def test_byte_tokens_equal_the_tokenizer(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    # Made up: pieces too long for a matrix, white space, and a special token's text.
    odd = ["ab" * 3000, "a" * 20001, " " * 500 + "x", "<|endoftext|>", "\r\n\t it's 123456!!?? 'S", "é" * 99, "\x00\x7f  \U0001f600"]
    rows = rows + [(1000 + i, x, None, None, 0, None) for i, x in enumerate(odd)]
    got = {r.doc_id: r for r in decode_bytes(encode_bytes(spark.createDataFrame(rows, SCHEMA), path), path).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        assert got[i].ids == plain.encode_ordinary(text or ""), i
        assert bytes(got[i].decoded) == (text or "").encode(), i


def test_fingerprints_take_few_bytes():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << phrases.FINGERPRINT_BITS, 300_000).astype(np.uint64))
    rows = phrases.packed(values, np.ones(len(values), np.uint8))
    assert rows.nbytes < 6 * len(values)
    whole = [np.frombuffer(x, np.uint32) + np.uint64(part << phrases.REST_BITS) for part, x in zip(*map(pa.Array.to_pylist, rows.columns[:2]), strict=True)]
    assert np.array_equal(np.concatenate(whole), values)


def plain_collocations(rows, top, least):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    result = []
    for lang, seen in counts.items():
        candidates = {x: a for x, a in seen.items() if len(x) > 1 and a >= least}
        longer = Counter()
        for x, a in candidates.items():
            for i in range(len(x)):
                for j in range(i + 2, len(x) + 1):
                    if j - i < len(x):
                        longer[x[i:j]] = max(longer[x[i:j]], a)
        ranked = []
        for x, a in candidates.items():
            if 100 * longer[x] < 80 * a:
                score, k = min((2000000 * a // (seen[x[:k]] + seen[x[k:]]), k) for k in range(1, len(x)))
                ranked.append((-score, -a, " ".join(x).encode(), seen[x[:k]], seen[x[k:]]))
        result += [(lang, i, x.decode(), -a, left, right, words[lang], -score)
                   for i, (score, a, x, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("bits", [27, 8])
def test_collocations(spark, rows, monkeypatch, bits):
    """A table so small that most phrases share a bit gives the same result."""
    monkeypatch.setattr(phrases, "TABLE_BITS", bits)
    expected = plain_collocations(rows, 40, 12)
    assert {x[0] for x in expected} == {"en", "fr", "", "und"}
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), top=40, least=12).collect()
    assert sorted(map(tuple, got)) == expected


def plain_audit(rows, least, top):
    found, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        found[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    result = []
    for lang, seen in found.items():
        kept, sources = [x for x, n in seen.items() if n >= least], [y for x, y in used if x == lang]

        def shares(counts, kept=kept):
            size = sum(counts[x] for x in kept) + 5 * len(kept)
            return {x: 1 + 10**9 * (counts[x] + 5) // size for x in kept}

        whole, share = shares(sum((used[lang, x] for x in sources), Counter())), {x: shares(used[lang, x]) for x in sources}
        for source in sources:
            pairs = sorted((-sum(abs(share[source][t] - share[x][t]) for t in kept), x) for x in sources if x != source)
            terms = sorted((whole[t] - share[source][t], t) for t in kept if used[lang, source][t] and share[source][t] > whole[t])
            result += [(lang, source, part, x, -value, i) for part, ranked in (("pair", pairs), ("term", terms[:top]))
                       for i, (value, x) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_audit(spark, rows, monkeypatch, small):
    """Many shards, passes, blocks and partial counts give the same result."""
    if small:
        for name, value in {"SHARD_TERMS": 3, "BROADCAST_BYTES": 400, "BLOCK_SOURCES": 2, "HELD_SLOTS": 10, "SLICE_BYTES": 2000}.items():
            monkeypatch.setattr(source_audit, name, value)
    extra = [(5000, "", "xx", "a", 0, None), (5001, None, "xx", "b", 0, None), (5002, "!", "en", "mute", 0, None)]
    got = source_audit.divergence_audit(spark.createDataFrame(rows + extra, SCHEMA), least=10, top=4).collect()
    assert sorted(map(tuple, got)) == plain_audit(rows + extra, 10, 4)


def test_shares_are_exact_for_huge_counts():
    count, size, kept = 7 * 10**11 + 3, 3 * 10**14 + 7, 12345
    assert source_audit._shares(np.array([count]), size, kept)[0] == 1 + 10**9 * (count + 5) // (size + 5 * kept)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert decode_bytes(encode_bytes(empty, path), path).count() == 0
    assert phrases.collocations(empty).count() == 0
    assert source_audit.divergence_audit(empty).count() == 0
