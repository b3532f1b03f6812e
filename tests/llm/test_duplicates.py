import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm import paragraphs
from orderlens.llm.components import connected_components
from orderlens.llm.embeddings import embedding_groups
from orderlens.llm.paragraphs import remove_similar_paragraphs, tuned_bands
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.shared import materialize
from orderlens.llm.simhash import fingerprint, near_duplicate_groups, simhash_groups


def groups_of(nodes, links):
    """The smallest connected node of each node, one link at a time."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 520)] + [(900, 900), (901, 902), (902, 901)]
    edges = spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == groups_of({x for link in links for x in link}, links)
    assert connected_components(edges.limit(0)).count() == 0


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = [0, 0, *centres, *centres]
    for centre in centres:
        values += [centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(20)]
    values += [values[-1] ^ 7, values[-1] ^ 7 ^ 3 << 50]
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    near = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint"))
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in near.collect()} == groups_of(range(len(values)), links)


def test_texts_alike_but_for_case_and_spaces_share_a_fingerprint(documents):
    rows = [(1, "The Cat sat on the mat"), (2, "the cat  sat\non the mat "), (3, None), (4, " \t"), (5, "É x"), (6, "é x")]
    got = {r.doc_id: r for r in simhash_groups(documents(rows)).collect()}
    assert got[2].component_id == 1
    assert got[4].component_id == 3 and got[3].fingerprint == 0
    assert got[5].fingerprint != got[6].fingerprint
    assert fingerprint("a b") == fingerprint("A b")
    assert simhash_groups(documents([])).count() == 0


def brute_force_cut(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(c for c, x in zip(data, gone, strict=True) if not x)
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(1)
    parts = ["".join(rng.choice("abé ") for _ in range(n)) for n in (3, 5, 9, 14, 30, 60)]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    rows += [(500, None), (501, ""), (502, "a" * 900), (503, "a" * 30), (504, "abc" * 200), (-1, "xyz" * 40)]
    for length in (16, 33):
        cut = remove_repeated_passages(documents(rows), length)
        got = cut.select("doc_id", "cut.*", F.sha2("cut.kept", 256).alias("digest")).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in got} == brute_force_cut(rows, length)
    assert remove_repeated_passages(documents([])).count() == 0


def test_near_copies_of_a_paragraph_are_removed(documents):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    paragraph, other = " ".join(words[:60]), " ".join(words[100:160])
    changed = " ".join([*words[:59], "new"])
    rows = [
        (7, f"start\n{paragraph}\n{other}"),
        (8, f"{changed}\nown words"),
        (9, other),
        (10, " ".join(words[200:300])),
        (11, f"{paragraph}\n{paragraph}"),
        (12, None),
        (13, ""),
    ]
    got = {r.doc_id: (r.n_paragraphs, r.removed, r.kept_in) for r in remove_similar_paragraphs(documents(rows)).collect()}
    assert got == {
        7: (2, [], []),
        8: (1, [0], [7]),
        9: (1, [0], [7]),
        10: (1, [], []),
        11: (2, [0, 1], [7]),
        12: (0, [], []),
        13: (0, [], []),
    }
    bands, rows_each = tuned_bands(0.8)
    assert 1 - (1 - 0.8**rows_each) ** bands >= 0.999


def test_passages_inside_longer_lines_are_removed(documents):
    rng = random.Random(6)
    own = iter([f"é{rng.randrange(10**9)}" for _ in range(2000)])
    passage = " ".join(next(own) for _ in range(52))

    def some(count):
        return " ".join(next(own) for _ in range(count))

    line = some(40)
    rows = [
        (1, f"{some(30)} {passage} {some(35)}"),
        (2, f"{some(5)}\n{some(41)}  {passage} {some(50)}"),
        (3, f"{line}\n{some(30)} {passage.replace(' ', chr(10), 30)} {some(30)} {passage} {some(9)}"),
        (4, f"{line}\n{some(60)}"),
        (5, " ".join(passage.split()[:19]) + " " + some(60)),
        (6, "a " * 50),
    ]
    got = {r.doc_id: r for r in remove_similar_paragraphs(documents(rows)).collect()}
    cut = {i: [" ".join(text[s.begin : s.end].split()) for s in got[i].spans] for i, text in rows}
    assert cut == {1: [], 2: [passage], 3: [passage, passage], 4: [], 5: [], 6: [" ".join("a" * 49)]}
    assert {i: r.kept_in for i, r in got.items()} == {1: [], 2: [1], 3: [1], 4: [3], 5: [], 6: [6]}
    assert got[4].removed == [0]


def test_near_copies_wrapped_into_short_lines_are_removed(documents):
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(12)]
    changed = " ".join([*lines[-1].split()[:-1], "new"])
    wrapped = "\n".join(lines)
    rows = [(1, wrapped), (2, "\n".join([*lines[:-1], changed])), (3, "short\n\nlines"), (4, f"{lines[0]} {lines[1]}\nshort")]
    got = {r.doc_id: r for r in remove_similar_paragraphs(documents(rows)).collect()}
    assert got[1].n_paragraphs > 0 and got[1].removed == []
    assert got[2].removed == list(range(12)) and got[2].kept_in == [1]
    assert got[3].n_paragraphs == 0
    assert got[4].n_paragraphs == 1
    # No line is left out.
    for text in (wrapped, "\n".join(["other words"] * 3 + lines)):
        blocks = list(paragraphs.split_paragraphs(text, 20))
        assert [i for at, n, _ in blocks for i in range(at, at + n)] == list(range(text.count("\n") + 1))
        assert all(len(block.split()) >= 20 for _, _, block in blocks)


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    vectors = [(centres[i % 5] + rng.normal(size=8) * 0.35).tolist() for i in range(120)]
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 3).tolist()]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, vectors[0], None), (904, [1.0, None], 0), (905, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(frame, 0.9).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= 0.9) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(close, False)
    smallest = groups_of(range(len(x)), list(zip(*np.nonzero(close), strict=True)))
    assert close.any()
    for i in range(len(x)):
        assert got[i] == (close[i].sum(), smallest[i], smallest[i] == i)
    assert all(got[i] == (0, i, True) for i, *_ in odd)
    assert embedding_groups(frame.limit(0)).count() == 0


def test_paragraph_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK_TEXTS", 4)
    rng = random.Random(9)
    texts = []
    for _ in range(4):
        base = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(25):
            words = list(base)
            for place in rng.sample(range(60), rng.choice([1, 1, 1, 2])):
                words[place] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, name int")
    lines = paragraphs.document_paragraphs(frame)
    groups = paragraphs.similar_groups(paragraphs._signed(lines, 0.8), lines)
    named = lines.select("id", "doc_id").join(groups, "id", "left").collect()
    sets = [paragraphs.shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) / len(a | b) >= 0.8
    ]
    want = groups_of(range(len(texts)), links)
    got = {}
    for row in named:
        got.setdefault(row.component if row.component is not None else row.id, set()).add(row.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(
        sorted(i for i in want if want[i] == c) for c in set(want.values())
    )


def test_overlapping_spans_are_joined_in_little_memory():
    random.seed(4)
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    rows = [[(b := random.randrange(60), b + random.randrange(1, 9)) for _ in range(random.randrange(6))] for _ in range(300)]
    expected = []
    for row in rows:
        # A span covers its characters and the places between them, so touching spans join.
        inside = {2 * begin + i for begin, end in row for i in range(2 * (end - begin) + 1)}
        edges = [[x // 2 for x in sorted(inside) if x + step not in inside] for step in (-1, 1)]
        expected.append([{"begin": begin, "end": end} for begin, end in zip(*edges, strict=True)])
    spans = pa.array([[{"begin": begin, "end": end} for begin, end in row] for row in rows], span)
    assert paragraphs.joined_spans.func(spans).to_pylist() == expected

    begin = pa.array(np.tile(np.arange(500, dtype=np.int32) * 6, 1000))
    end = pa.array(begin.to_numpy() + 120)
    many = pa.ListArray.from_arrays(np.arange(0, 500_001, 500, dtype=np.int32), pa.StructArray.from_arrays([begin, end], ["begin", "end"]))
    tracemalloc.start()
    joined = paragraphs.joined_spans.func(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert joined.to_pylist() == [[{"begin": 0, "end": 499 * 6 + 120}]] * 1000
    assert peak < 100 * len(begin)


def test_written_tables_pass_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    texts = spark.range(0, 2000, numPartitions=1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r["size"] for r in materialize(texts.mapInPandas(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) == 20_000_000 and max(found) < 5_000_000
