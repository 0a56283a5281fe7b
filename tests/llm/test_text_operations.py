"""Encoding, packing, near-copies, quality, page text: exact comparisons on small rows."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalis.llm import host_rules, quality_model
from natalis.llm.page_text import extract_pages, read_blocks, text_of
from natalis.llm.piece_encoding import PieceEncoder, encode_pieces
from natalis.llm.sequence_packing import cut_pieces, pack_sequences, plan_sequences
from natalis.llm.similar_texts import SPARE_BLOCKS, _cells, add_fingerprints, fingerprint, group_similar, keep_one_of_each, spare_blocks

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", "  Hello   world\n\tfoo ▁x  ", "a" * 3_000, "thethe" * 500, "日本 é😀<s>", "\x00\x1c\x85 Σ' 's it's", "=== -----", "Ünḯ ǅ"]


def random_texts(n, seed=2):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcde   ▁eeetthin\n\t日é😀'.,1", k=rng.randint(0, 80))) for _ in range(n)]


def test_pieces_equal_the_library(spark, texts):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = texts([(i, t) for i, t in enumerate(ODD + random_texts(3_000))])
    for row in encode_pieces(docs, model).collect():
        want = library.encode(row.text or "", add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want)


def test_long_words_equal_the_library_and_take_little_time():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        encoder = PieceEncoder(f.read())
    rng = random.Random(6)
    alphabets = ["ab", "aab", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz", "=-_", "0123456789", "日本語中国人的", "thethingisandor", "ABCabcé😀"]
    words = ["".join(rng.choices(a, k=rng.randint(150, 900))) for a in alphabets for _ in range(40)]
    words += [a * 400 for a in ("a", "the", "=", "ing", "aab")]
    words += ["".join(rng.choices(["the", "aaaa", "ing", "international", "q", "----", "ation"], k=200)) for _ in range(60)]
    for word, ids in zip(words, encoder.encode_words(["▁" + w for w in words])):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(word), word
    long = "".join(rng.choices("etaoinshrdlucmfw", k=160_000))
    start = time.process_time()
    ids = encoder.encode_words(["▁" + long])[0]
    assert time.process_time() - start < 2
    assert np.frombuffer(ids, np.int32).tolist() == library.encode(long)


def test_cut_and_packed_tokens_restore_every_text(spark, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = texts([(i, t) for i, t in enumerate(ODD + random_texts(500))])
    packed = pack_sequences(cut_pieces(docs, path, 64, 1), 64).collect()
    found, used = {}, Counter()
    for p in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == 64 * p.piece == len(found.get(p.doc_id, []))
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for row in docs.collect():
        assert found[row.doc_id] == library.encode(row.text or "", add_special_tokens=False).ids + [1]
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64 and len(used) <= sum(used.values()) / 64 * 1.05 + 1


@pytest.mark.parametrize("capacity", [9, 100, 4_096])
def test_plan_places_every_piece_once(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        counts = Counter(rng.randint(1, capacity if rng.random() < 0.5 else max(1, capacity // 5)) for _ in range(rng.randint(0, 300)))
        plan, used, placed = plan_sequences(counts, capacity), Counter(), Counter()
        for p in plan:
            later = [q.first for q in plan if q.length == p.length and q.first > p.first]
            for k in range(min(later, default=counts[p.length]) - p.first):
                used[p.sequence + k // p.each] += p.length
                placed[p.length] += 1
        assert placed == counts and max(used.values(), default=0) <= capacity


def test_unplaceable_lengths_get_no_place(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 99)], "k int, length int")
    assert {r.k: r.offset for r in pack_sequences(rows, 10).collect()} == {1: 0, 2: None, 3: None, 4: None}


def test_groups_equal_brute_force(spark, texts):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(60)]
    prints = []
    for c in centres:
        for _ in range(8):
            for _ in range(rng.randint(0, 3)):
                c ^= 1 << rng.randrange(64)
            prints.append(c)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate([0, 0, *prints])]
    got = {r.doc_id: r.component_id for r in group_similar(spark.createDataFrame(signed, "doc_id long, fingerprint long"), 3).collect()}
    values, root = [0, 0, *prints], list(range(len(signed)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3 and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert got == dict(enumerate(root))


@pytest.mark.parametrize("spare", SPARE_BLOCKS)
def test_near_fingerprints_meet_with_any_number_of_blocks(spare):
    rng = random.Random(spare)
    left = [rng.getrandbits(64) for _ in range(2_000)]
    right = [x ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))) for x in left]
    cells = zip(_cells(np.array(left, np.uint64), 3, spare), _cells(np.array(right, np.uint64), 3, spare))
    assert np.any([a == b for a, b in cells], axis=0).all()


def test_more_fingerprints_are_cut_into_more_blocks():
    chosen = [spare_blocks(10 ** k, 3) for k in range(13)]
    assert chosen == sorted(chosen) and chosen[0] == 3 and chosen[-1] > 5


def test_fingerprint_bits_equal_a_plain_count():
    for text in [*ODD, *random_texts(300), "a b c " * 200]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        assert fingerprint(text, 3) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_one_of_each(spark, texts):
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("A b", 3) == fingerprint("a  B", 3) != 0
    rows = [(3, "one two three four"), (2, "One two three four"), (2, "One two three four"), (5, None), (6, ""), (None, "else entirely here")]
    docs = texts(rows)
    assert sorted((r.doc_id or 0) for r in keep_one_of_each(docs, 3, 3).collect()) == [0, 2, 5]
    assert add_fingerprints(docs.limit(0), 3).count() == keep_one_of_each(docs.limit(0), 3, 3).count() == 0


def test_measures_equal_a_plain_count(spark, texts):
    samples = [None, "", "a b c d e f a b c d e", "a " * 3_000, "x\nx\n\nx\r\n x", "# $5 | é", *random_texts(300)]
    for row in host_rules.measure(texts([(i, t) for i, t in enumerate(samples)])).collect():
        text = row.text or ""
        words, places, covered = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set()
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i: i + 5]), []).append(i)
        for found in places.values():
            covered.update(i + k for i in found if len(found) > 1 for k in range(5))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row.m)[:5] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                    len(lines) - len(set(lines)), len(covered))


def test_hosts_with_a_habit_are_held_to_strict_limits(spark, texts):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy, border = clean + " #" * 20, clean + " #" * 3
    docs = texts([(i, noisy, "bad") for i in range(60)] + [(100, border, "bad"), (101, clean, "bad"), (102, border, "good"), (103, None, None)]
                 + [(200 + i, clean, "good") for i in range(60)])
    kept = {r.doc_id: r.kept for r in host_rules.apply_host_rules(host_rules.measure(docs)).collect()}
    assert (kept[0], kept[100], kept[101], kept[102], kept[103], kept[200]) == (False, False, True, True, False, True)


def test_quality_model_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    model = quality_model.fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality_model.judge_quality(docs.withColumn("evidence", model.log_odds(quality_model.features(F.col("text")))))
    tested = judged.select("doc_id", "kept").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right, all_rows = tested.agg(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * all_rows
    empty = quality_model.fit_quality_model(docs.limit(0), labels.limit(0))
    assert set(empty.weights) == {0.0}


def test_a_document_is_judged_by_the_others_of_its_site(spark):
    rows = [(i, float(e), f"h{i % 3}", f"p{i % 2}") for i, e in enumerate([3, -2, 1, 4, -1, 2, 0.5, -3, 2, 1, -1, 5])] + [(50, 4.0, "alone", None), (51, -1.0, None, "p")]
    judged = quality_model.judge_quality(spark.createDataFrame(rows, "k int, evidence double, source string, lang string")).collect()
    rate = (sum(1 / (1 + math.exp(-r[1])) for r in rows) + 0.5) / (len(rows) + 1)
    alone = {r.k: r for r in judged if r.k >= 50}
    # Nothing else is known of these sites, so only the documents' own evidence counts.
    for k, evidence in ((50, 4.0), (51, -1.0)):
        assert alone[k].site_quality == pytest.approx(rate) and alone[k].quality == pytest.approx(1 / (1 + math.exp(-evidence)))


def test_article_text_of_pages(spark):
    page = """<body><header><h1>Site</h1></header><div id="sidebar-2"><p>side</p></div><div class="cookie-notice">We use</div>
      <div class="post-{n}"><h1>Title &amp; more</h1><p>First  part <a href="x">link</a><br>goes on, long enough.</p>
      <p class="ad">Buy</p><p>Last &lt;b&gt; one</div><section id=comments><article>Nice!</article></section>
      <form>Search</form><script>var a = "</p>";</script><footer>c</footer>"""
    want = "Title & more\n\nFirst part link goes on, long enough.\n\nLast <b> one"
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", page.replace("{n}", str(i))) for i in range(3)] + [
        (3, None, None), (4, "x", ""), (5, "https://a.example/5", "<p>Only this"), (6, "https://b.example", "<nav>menu</nav>")],
        "page_id int, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == {0: want, 1: want, 2: want, 3: "", 4: "", 5: "Only this", 6: ""}


LONG = "A long text that makes up the article. " * 20


def parts_of(html):
    return text_of(read_blocks(html), {}).replace(LONG.strip(), "LONG").split("\n\n")


@pytest.mark.parametrize("html, want", [
    ('<body class="single has-sidebar"><h1>T</h1><p>{}</p><div class="sidebar">x</div></body>', ["T", "LONG"]),
    ('<body class="sidebar"><article class="post comments"><h1>T</h1><p>{}</p></article></body>', ["T", "LONG"]),
    ('<article><h1>T</h1><p>{}</p><section id="related-work">R</section><p id="social-policy">S</p></article>', ["T", "LONG", "R", "S"]),
    ('<div class="wrapper sidebar-right"><h1>T</h1><p>{}</p><div class="sidebar-right">x</div></div>', ["T", "LONG"]),
    ('<h1>T</h1><div class="social"><p>{}</p></div>', ["T", "LONG"]),
    ('<div><h1>T</h1><p>short</p></div><section id="comments"><p>{}</p></section>', ["T", "short"]),
])
def test_names_with_a_furniture_word_keep_the_article(html, want):
    assert parts_of(html.format(LONG)) == want


@pytest.mark.parametrize("html", [
    "<article><h1>T</h1><div class=content><p>{0}</p><h2>A</h2><p>{0}</p></div></article>",
    "<article><h1>T</h1><p>lead</p><div class=content><p>{0}</p><h2>A</h2><h2>B</h2><h2>C</h2><p>{0}</p></div></article>",
])
def test_subheadings_do_not_outvote_the_title(html):
    found = parts_of(html.format(LONG))
    assert found[0] == "T" and found.count("LONG") == 2 and ("lead" in found) == ("lead" in html)


def test_articles_in_several_sections_stay_whole(spark):
    page = ("<body><div class=intro><h1>T</h1><p>{0}</p></div><div class=more-{1}><h2>A</h2><p>{0}</p></div><section><h2>End</h2><p>Last words</p></section>"
            "<div class=list><a href=x>One</a></div></body>")
    assert parts_of(page.format(LONG, 1)) == ["T", "LONG", "A", "LONG", "End", "Last words"]
    pages = spark.createDataFrame([(i, "https://a.example/", page.format(LONG, i)) for i in range(5)], "page_id int, url string, html string")
    assert {r.text.replace(LONG.strip(), "LONG") for r in extract_pages(pages).collect()} == {"T\n\nLONG\n\nA\n\nLONG\n\nEnd\n\nLast words"}


def test_pages_of_a_host_vote_on_containers(spark):
    rows = []
    for i in range(9):
        # Lists of links everywhere, but for one page whose list has a remark.
        extra = "Remarks without any link to go with it" if i == 4 else f"<a href=x>Another story {i}</a>"
        rows.append((i, f"https://a.example/{i}", f"<div class=text><h1>T{i}</h1><p>Story {i}</p></div><div class=list-{i}><p>{extra}</p></div>"))
    rows.append((9, "https://b.example/9", rows[4][2]))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text.split("\n\n") for r in extract_pages(pages).collect()}
    assert all(got[i] == [f"T{i}", f"Story {i}"] for i in range(9))
    assert got[9] == ["T4", "Story 4", "Remarks without any link to go with it"]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<b>", "<!x", "<a b='", "</b>", "<p c=\"d\" "])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    read_blocks(piece * 60_000)
    assert time.process_time() - start < 3
