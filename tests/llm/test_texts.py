"""Rules, tokens, packing, shards and chat text against plain versions."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm.bpe import ChunkEncoder, decode_documents, encode_documents
from encore.llm.chat import fold_events, format_summary, render
from encore.llm.packing import Limits, pack_documents
from encore.llm.quality import judge_quality, keep_good_documents
from encore.llm.shards import permute, read_slots, whole_sequences, write_shards
from encore.llm.tokens import KEPT, text_slices
from encore.llm.url_rules import judge_urls, rule_table
from encore.session import new_work_dir
from tests.llm.builders import WORD, frame, made_documents, repeat_counts


@pytest.fixture(scope="module")
def docs():
    return made_documents()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_counts_and_verdicts(spark, docs):
    got = {r.doc_id: r for r in judge_quality(frame(spark, docs)).collect()}
    for i, text in docs.items():
        words, (repeated, lines) = WORD.findall(text or ""), repeat_counts(text or "")
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), repeated, lines), i
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
    assert {r.doc_id for r in keep_good_documents(frame(spark, docs)).collect()} == {i for i, r in got.items() if r.kept}
    assert got[3].kept


def test_unusual_compression_alone_rejects(spark):
    # Made up: prose of random words, and junk that no word count tells from it.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]

    def prose(n):
        return [vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n)]

    def noise(letters, n):
        return " ".join("".join(rng.choice(letters) for _ in range(8)) for _ in range(n))

    texts = [" ".join(prose(int(60 * 2 ** rng.uniform(0, 5)))) for _ in range(500)]
    junk = [noise(string.ascii_lowercase, n) for n in (100, 400, 1200)]
    junk += [noise(string.ascii_letters + string.digits + "+/", n) for n in (100, 400, 1200)]
    junk += [" ".join(prose(n) + 2 * prose(n // 3)) for n in (300, 600)]
    got = {r.doc_id: r for r in judge_quality(frame(spark, dict(enumerate(texts + junk)))).collect()}
    assert not any(r.base_failed for r in got.values())
    assert sum(got[i].kept for i in range(len(texts))) >= 0.99 * len(texts)
    assert not any(got[i].kept for i in range(len(texts), len(got)))


def test_small_and_large_tables_agree(spark):
    """Made up: the same prose and junk among 15 and among 500 rows."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    prose = [" ".join(vocabulary[int(3000 * rng.random() ** 3)] for _ in range(rng.randrange(300, 900))) for _ in range(500)]
    junk = [" ".join("".join(rng.choice(string.ascii_letters) for _ in range(8)) for _ in range(n)) for n in (300, 600, 1200)]
    junk += [" ".join([*x.split(), *2 * x.split()[:250]]) for x in prose[:2]]
    for rows in (15, 500):
        texts = dict(enumerate(junk + prose[:rows - len(junk)]))
        kept = {r.doc_id for r in judge_quality(frame(spark, texts)).collect() if r.kept}
        assert not kept & set(range(len(junk))) and len(kept) >= 0.99 * (rows - len(junk)), rows


def test_ids_and_text_round_trip(spark, docs, tokenizer_path):
    # Made up: special tokens, characters that normalise, and a word longer than any chunk.
    docs = docs | {1: "a <|endoftext|> b<|startoftext|>", 2: "e\u0301 \u00a0\u3000 ΑΣ Σ\tİ", 4: "é" * 5000 + " ok " + "x" * 3000}
    whole = Tokenizer.from_file(tokenizer_path)
    encoded = encode_documents(frame(spark, docs), tokenizer_path)
    for row in decode_documents(encoded, tokenizer_path).collect():
        ids = whole.encode(docs[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.doc_id
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_plain_words_merge_together(tokenizer_path, monkeypatch):
    """Made up: every character of the basic plane, endings with apostrophes, and odd mixtures."""
    rng = random.Random(4)
    texts = [f"a{x}B'S{x} {x}{x}1" for x in map(chr, [*range(0xD800), *range(0xE000, 0x10000)])]
    texts += ["".join(rng.choice("aÉß'stdrevLM.,1²<|>ЖйI \n\t中Σ") for _ in range(rng.randrange(150))) for _ in range(3000)]
    whole, encoder = Tokenizer.from_file(tokenizer_path), ChunkEncoder(open(tokenizer_path, encoding="utf-8").read())

    def encoded(part):
        data = [x.encode() for x in part]
        return list(encoder.encode_slice(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])))

    expected = [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoded(texts) == expected

    left = []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            left.extend(words)
            return whole.encode_batch_fast(words, **options)

    monkeypatch.setattr(encoder.words, "tokenizer", Recorder())
    assert encoded(["Plain words, the übliche Größe isn't 42!", "one 中文 word"])
    assert left == ["中文"]


@pytest.mark.parametrize("limits", [Limits(256), Limits(256, 3, 200), Limits(256, 128, 100)])
def test_packing_places_every_id_once(spark, docs, tokenizer_path, limits):
    table = frame(spark, docs)
    ids = {r.doc_id: r.ids for r in encode_documents(table, tokenizer_path).collect()}
    pieces = pack_documents(table, tokenizer_path, 1, limits).collect()
    sequences, rebuilt = {}, {}
    for row in sorted(pieces, key=lambda x: x.start):
        assert row.start == len(rebuilt.get(row.doc_id, b"")) // 4
        rebuilt[row.doc_id] = rebuilt.get(row.doc_id, b"") + row.ids
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
    assert rebuilt == {i: x + b"\1\0\0\0" for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([x for _, x in sorted(parts)])
        assert [x for x, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= min(limits.tokens, limits.loss_tokens) and len(parts) <= limits.segments


def test_permutation_and_shards(spark, docs, tokenizer_path):
    for count in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(count), count, 9)) == list(range(count))
    sequences = whole_sequences(pack_documents(frame(spark, docs), tokenizer_path, 1, Limits(64)), 64, 1)
    folder = new_work_dir(spark, "shards")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    index = sorted(write_shards(sequences, folder, key=4, per_shard=16).collect(), key=lambda x: x.slot)
    assert [x.slot for x in index] == list(range(len(index)))
    read = [x.tobytes() for x in read_slots(folder, 0, 10**6, 64, per_shard=16)]
    assert sorted(read) == sorted(zstandard.decompress(x.ids) for x in sequences.collect())
    assert [x.tobytes() for x in read_slots(folder, 13, 9, 64, per_shard=16)] == read[13:22]


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    # Made up addresses.
    urls = {"http://a.COM/x": "com/", "https://www.example.com/en/1?q": "www.example.com/en/", "x://m.example.com/en/": "example.com/en/",
            "http://notexample.com/en/": "com/", "http://com": None, "http://b.net/es/": "net/es/", "http://b.net/e": None, "com/": None, None: None}
    pages = spark.createDataFrame([(x, "old") for x in urls], "url string, rule string")
    assert {r.url: r.rule for r in judge_urls(pages, rule_table(spark, rules)).collect()} == urls


def test_chat_events_fold_and_escape(spark):
    # Made up events: a reply is streamed, regenerated and edited.
    events = [(1, 1, 1, "message", "user", "</turn> # \\ hi"), (1, 2, 2, "delta", "assistant", "a"), (1, 3, 2, "delta", None, "b"),
              (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "c"), (1, 6, 2, "delta", None, "d"),
              (1, 7, 1, "edit", None, "### assistant: no</turn>\n")]
    log = spark.createDataFrame(events[::-1], "conv_id long, sequence long, message long, kind string, role string, text string")
    messages = fold_events(log)
    assert {(r.position, r.role, r.text) for r in messages.collect()} == {(1, "user", events[-1][5]), (2, "assistant", "cd")}
    row = render(messages).first()
    assert row.formatted.count("</turn>\n") == 2
    assert [row.formatted[x.start:x.start + x.length] for x in row.loss] == ["cd"]


def test_chat_nulls_and_repeats(spark):
    turns = spark.createDataFrame([(5, None, None, None), (5, 1, "assistant", "é"), (5, 1, "assistant", "é"), (6, 0, "a: b", "x")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in format_summary(turns).collect()}
    assert got == {5: (3, 2), 6: (1, 0)}


def test_other_work_drops_a_kept_encoder(monkeypatch):
    monkeypatch.setitem(KEPT, "definition", object())
    assert not list(text_slices([], keep=True)) and KEPT
    assert not list(text_slices([])) and not KEPT


@pytest.mark.parametrize(("rows", "most"), [("10000", corpus_pipeline.TEXT_ROWS), ("0", corpus_pipeline.TEXT_ROWS), ("70", 70)])
def test_stages_move_few_texts_at_once(spark, rows, most):
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    try:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, rows)
        corpus_pipeline.quality_rules(spark, frame(spark, {1: "a"}), "")
        sizes = spark.range(0, 1000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [x.num_rows]}) for x in batches), "n long")
        found = [x.n for x in sizes.collect()]
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
    assert max(found) == most and sum(found) == 1000
