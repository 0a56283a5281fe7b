import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from natalis.llm.hard_negatives import mine_hard_negatives
from natalis.llm.importance_sampling import checksums, resample
from natalis.llm.set_join import group_by_shingles

VECTOR = "vec_id long, embedding array<float>, label int"


def test_hard_negatives_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(8, 20))[rng.integers(0, 8, 900)] * 0.6 + rng.normal(size=(900, 20)) * 0.5).astype(np.float32)
    x[300:340] = x[300]
    labels = rng.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, labels))]
    odd = [(5, x[5].tolist(), int(labels[5])), (2_000, None, 1), (2_100, [float("nan")] * 20, 1), (2_200, [None] * 20, 1),
           (2_300, x[0].tolist(), None), (None, x[0].tolist(), 1), (2_400, [1.0, 2.0], 1), (2_500, [], 1), (2_600, [0.0] * 20, 2)]
    vectors = spark.createDataFrame(rows + odd, VECTOR).withColumnsRenamed({"vec_id": "id"})
    got = {}
    for r in mine_hard_negatives(vectors, vectors["id"] % 100 == 0, key="id").collect():
        got.setdefault((r.anchor_id, r.positive_id, r.positive_score), []).append((r["rank"], r.negative_id, r.negative_score))

    whole = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in enumerate(x)} | {2_600: np.zeros(20, int)}
    label = dict(enumerate(labels.tolist())) | {2_600: 2}
    want = {}
    for a in (*range(0, 900, 100), 2_600):
        scores = sorted((-int(whole[i] @ whole[a]), i) for i in whole if i != a)
        for positive, i in [s for s in scores if label[s[1]] == label[a]][:5]:
            found = [(n, -s) for s, n in scores if label[n] != label[a] and 30 * -positive <= 100 * -s <= 90 * -positive][:10]
            if found:
                want[a, i, -positive] = [(rank, n, s) for rank, (n, s) in enumerate(found, 1)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTOR)
    assert mine_hard_negatives(none, none["vec_id"] > 0).count() == 0


def test_checksums_are_those_of_zlib():
    rng = np.random.default_rng(1)
    features = [rng.bytes(int(n)) for n in (*rng.integers(0, 40, 500), 1_024, 1_025, 5_000, 100_003)] + [b"", b"\0" * 3_000]
    assert checksums(features).tolist() == [zlib.crc32(f) for f in features]


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_resampling_against_a_plain_version(spark):
    rng = np.random.default_rng(5)
    pool = ["Alpha", "beta", "gámma", "delta7", "um", "dois", "três", "x_y", "don't", "ΔΩ", "end.", " mid"]
    docs = [(i, " ".join(rng.choice(pool[: 5 + i % 8], rng.integers(0, 60)))) for i in range(300)]
    docs += [(7, docs[7][1]), (400, None), (401, ""), (402, "q" * 50_000 + " end" * 30), (None, "beta " * 30)]
    target = [("beta gámma dois " * 20,), (None,)]
    for longest in (1, 2):
        result = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string"), 10, longest)

        def buckets(text):
            w = _words(text)
            return len(w), [zlib.crc32(" ".join(w[i: i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

        s, t = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([d[1] for d in docs], [x[0] for x in target]))
        gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
        rows = []
        for key, text in docs:
            n, found = buckets(text)
            weight = sum(map(gain, found)) // len(found) if found else 0
            h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
            rows.append((n, (key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
        long_enough = sorted((r for n, r in rows if n >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
        ranked = Counter((*r, i if i <= len(long_enough) * 10 // 100 else None) for i, r in enumerate(long_enough, 1))
        assert Counter(map(tuple, result.collect())) == ranked + Counter((*r, None) for n, r in rows if n < 20)


def _plain_groups(docs, percent=80):
    sets = []
    for _, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i: i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(docs):
        if key is not None:
            smallest[find(i)] = min(key, smallest.get(find(i), key))
    return Counter((key, len(s), smallest.get(find(i))) for i, ((key, _), s) in enumerate(zip(docs, sets)))


def test_overlapping_documents_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 5)))
    passage = [word() for _ in range(60)]
    docs = []
    for family in range(25):
        base = [word() for _ in range(rng.integers(6, 150))]
        for _ in range(rng.integers(1, 12)):
            text = list(base)
            # Edits of every extent, so that many pairs lie close to the limit on either side.
            for _ in range(rng.integers(0, max(len(base) // 25, 2))):
                text[rng.integers(0, len(text))] = word()
            if rng.random() < 0.3:
                text = text[: rng.integers(1, len(text) + 1)]
            docs.append((len(docs) * 3 % 401, " ".join(text + passage * (family % 4 == 0))))
    docs += [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one\ttwo"), (905, "one two three"), (906, docs[0][1].upper()),
             (docs[3]), (None, docs[5][1]), (None, "alone with no key at all"), (907, "été " * 3), (908, "na " * 5_000)]
    got = group_by_shingles(spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "name"), text="name")
    assert Counter(map(tuple, got.collect())) == _plain_groups(docs)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert group_by_shingles(none).count() == 0
    assert resample(none, none, 10).count() == 0
