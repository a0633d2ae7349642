"""Duplicate removal against comparisons of everything with everything."""

import random

import numpy as np
import pytest

from encore.llm.components import connected_components
from encore.llm.document_join import document_groups, drop_similar_documents
from encore.llm.embedding_dedup import similar_vectors
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.repeats import drop_repeated_passages
from encore.llm.tokens import in_owner_order
from tests.llm.builders import frame, groups, made_documents, shingle_set


@pytest.fixture(scope="module")
def docs():
    return made_documents()


def test_document_groups(spark, docs):
    sets = {i: shingle_set(x) for i, x in docs.items()}
    want = groups(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(frame(spark, docs)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in docs}
    assert len(set(want.values())) < len(docs) - 5
    kept = drop_similar_documents(frame(spark, docs))
    assert kept.columns == ["doc_id", "text", "n_bytes"]
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_repeated_lines(spark, docs):
    lines = {(i, j): shingle_set(y) for i, x in docs.items() for j, y in enumerate((x or "").split("\n"))}
    order = sorted(x for x in lines if lines[x])
    later = {y for i, y in enumerate(order) if any(
        100 * len(lines[x] & lines[y]) >= 75 * len(lines[x] | lines[y]) for x in order[:i])}
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(frame(spark, docs)).collect()}
    for i, text in docs.items():
        parts = (text or "").split("\n")
        kept = [x for j, x in enumerate(parts) if (i, j) not in later]
        assert got[i] == (None if text is None else "\n".join(kept), len(parts) - len(kept)), i


def test_lines_are_removed_without_python_workers(spark, capsys):
    changed = {1: "one line of five words\n\nkept\n", 2: "\none line of five words\n\nalso kept\n", 3: "one line of five words"}
    result = drop_repeated_lines(frame(spark, changed))
    assert {r.doc_id: r.text for r in result.collect()} == {1: changed[1], 2: "\n\nalso kept\n", 3: ""}
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_lines_linked_only_by_a_later_line_stay(spark):
    words = [f"w{i}" for i in range(40)]
    # The third line is 80% similar to both others, which are 64% similar.
    texts = {1: " ".join(["a", "b", "c", "d", *words[4:]]), 2: " ".join([*words[:-4], "e", "f", "g", "h"]), 3: " ".join(words)}
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == texts | {3: ""}


def test_large_groups_of_edited_lines(spark):
    rng = random.Random(4)
    line = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(300):
        edited = list(line)
        for _ in range(rng.randrange(1, 4)):
            edited[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(edited)
    sets = [shingle_set(x) for x in texts.values()]
    later = {i for i, y in enumerate(sets) if any(100 * len(x & y) >= 75 * len(x | y) for x in sets[:i])}
    got = {r.doc_id for r in drop_repeated_lines(frame(spark, texts)).collect() if r.lines_removed}
    assert got == later and 0 < len(later) < 299


def test_repeated_passages(spark, docs):
    seen = set()
    got = {r.doc_id: r for r in drop_repeated_passages(frame(spark, docs)).collect()}
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            window = data[p:p + 100]
            gone[p:p + 100] |= window in seen
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (
            len(data), gone.sum(), (np.diff(np.r_[False, gone].astype(int)) == 1).sum(), kept), i


def test_empty_tables(spark):
    none = frame(spark, {})
    for operator in (document_groups, drop_similar_documents, drop_repeated_lines, drop_repeated_passages):
        assert operator(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    vectors = [*centres, *(centres[i % 9] + 0.12 * rng.standard_normal(16) for i in range(200)), *centres[:5]]
    rows = [(i, [float(np.float32(y)) for y in x], i % 2) for i, x in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[0][1], None), (904, [], 1)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([x[1] for x in rows[:-5]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.9 * near.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))


@pytest.mark.parametrize("owners", [40, 100_000])
def test_sets_are_ordered_by_owner(owners):
    rng = np.random.default_rng(5)
    owner, key = rng.integers(0, owners, 5000), rng.integers(0, 9, 5000)
    assert (in_owner_order(np.argsort(key, kind="stable"), owner) == np.lexsort((key, owner))).all()
