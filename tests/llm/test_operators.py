"""Training-data operators against plain statements of what they compute, on small invented rows."""

import hashlib
import itertools
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from lampwire.llm import (exact_copies, mixture, near_copies, pages, pieces, quality, shards, token_files, top_vectors,
                          warc)
from lampwire.session import work_dir

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")
# ``size``, ``count``, ``hash`` and ``copies`` clash with names that operators use inside.
DOCS = "doc_id long, text string, lang string, source string, size string, count string, hash string, copies string"


def _texts():
    """Invented texts: random words, edited copies, exact copies and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 90))) for _ in range(20)]
    for text in texts[:8]:
        for edits in (1, 2, 4):
            own = text.split()
            for _ in range(edits):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper().replace("É", "é"), texts[1].replace(" ", "\n\t"), texts[1] + " "]
    return texts + [None, "", " \n ", "one", "One", "two words", "😀 x y", "word " * 6000, "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "c"][i % 4], "1", "2", "3", "4") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies(docs):
    groups = {}
    for i, text in enumerate(_texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_copies.find_exact_copies(docs).collect()} == want


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_copies(docs, words, percent):
    sets = {}
    for i, text in enumerate(_texts()):
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[j:j + words]) for j in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, words, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_combinations_of_frequent_tokens_find_all_near_copies():
    """Any two sets at the threshold share a key, also when all their tokens are frequent."""
    draw = np.random.default_rng(5)
    for _ in range(300):
        n = int(draw.integers(2, 300))
        base = np.sort(draw.choice(10_000, 2 * n, replace=False))
        most = int(n * 15 / 185)
        out, extra = draw.integers(0, most + 1), draw.integers(0, most + 1)
        a = base[:n]
        b = np.sort(np.concatenate([draw.choice(a, n - out, replace=False), base[n:n + extra]]))
        if 100 * len(np.intersect1d(a, b)) < 85 * len(np.union1d(a, b)):
            continue
        keys = [set(near_copies._keys(len(x), x, np.full(len(x), 50), 85).tolist()) for x in (a, b)]
        assert keys[0] & keys[1] or np.array_equal(a, b), n


def test_shards(docs):
    rows = shards.split_evenly(docs.where("doc_id < 44"), 4).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in enumerate(_texts()[:44])}
    assert {r.doc_id: r.size for r in rows} == sizes
    total = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(total) - min(total) < 2.5 * max(sizes.values())
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_shards_keep_copies_together(spark):
    """Groups of copies stay whole unless larger than a shard; long source names with one start stay apart."""
    draw = random.Random(9)
    texts = [("".join(draw.choices("abcdef ", k=draw.randint(20, 400))), draw.choice([None, "a-long-source-1", "a-long-source-2"])) for _ in range(900)]
    for i in range(60):
        texts += [(texts[i][0], draw.choice([None, "b"]))] * draw.randint(1, 25)
    giant = [("giant " * 50, "c")] * 300
    rows = [(i, t, None, s) for i, (t, s) in enumerate(texts + giant)]
    got = shards.split_evenly(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5), 8).collect()
    text = {i: t for i, t, _, _ in rows}
    total = [sum(r.size for r in got if r.shard == s) for s in range(8)]
    assert sorted(r.doc_id for r in got) == list(range(len(rows))) and max(total) - min(total) < 0.03 * max(total)
    homes = {}
    for r in got:
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
        assert r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) and (r.law, r.grown_shard) == ("bytes", None)
    assert {t for t, own in homes.items() if len(own) > 1} == {"giant " * 50}


def test_mixture(docs):
    rows = mixture.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(_texts())}
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_sources(docs.repartition(5)).collect()))
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert all(r.taken <= 2 * r.size for r in rows)


def test_top_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=5)]) for i in range(250)]
    rows += [(250, rows[3][1]), (300, None), (301, [1.0, None]), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (400, [2.0, -3.0]), (401, [2.0**31]),
             (500, [-(2.0**20)] * 5)]
    got = top_vectors.top_vectors(spark.createDataFrame(rows + rows[:3] + rows[100:101], "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (5 - len(v)))).astype(int) for i, v in rows
             if v and None not in v and np.isfinite(v).all()}
    want = [(q, n, i, s) for q in whole if q % 100 == 0 for n, (s, i) in enumerate(
        sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


@needs_vocabulary
def test_token_files(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(VOCABULARIES, token_files.VOCABULARY)
    files = token_files.write_token_files(docs, work_dir(spark, "tokens"), path, tokens_per_file=500)
    start, want = 0, []
    for i, text in enumerate(_texts()):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), token_files.zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files).collect())) == want


@needs_vocabulary
def test_tokens_around_unusual_characters():
    """Invented texts with each control character and space, and letters that change when lowered, around words."""
    from tokenizers import Tokenizer
    path = os.path.join(VOCABULARIES, token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    signs = [chr(c) for c in (*range(0x21), *range(0x7F, 0xA1), 0x1680, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF, 0x130, 0x131, 0xDF, 0x1E9E)]
    texts = [f"{c}One{c}two, {c} three.{c} GEZ{c}!" for c in signs]
    got = token_files._encode(texts, path, 2)
    assert [c for c, t, ids in zip(signs, texts, got, strict=True) if ids.tolist() != [*library.encode(t, add_special_tokens=False).ids, 2]] == []


@needs_vocabulary
def test_tokens_of_many_new_words(monkeypatch):
    """Invented words, ever new ones, take no more memory than allowed, and texts without words have the end id alone."""
    from tokenizers import Tokenizer
    path, draw = os.path.join(VOCABULARIES, token_files.VOCABULARY), random.Random(5)
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    token_files._tokenizer.cache_clear()
    assert [x.tolist() for x in token_files._encode(["", " \n"], path, 2)] == [[2], [2]]
    for _ in range(5):
        texts = [" ".join("".join(draw.choices("abcdeéßñA7'.", k=draw.randint(1, 9))) + draw.choice(["", ",", "?!"]) for _ in range(90)) for _ in range(3)]
        assert [x.tolist() for x in token_files._encode(texts, path, 2)] == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert len(token_files._tokenizer(path)[1]) <= 100
    token_files._tokenizer.cache_clear()


def test_wavelet_matrix_lookups():
    numbers = np.random.default_rng(1).integers(0, 700, 9000).astype(np.uint32)
    _, _, matrix = token_files.unpack(token_files.pack(np.array([1]), np.array([9000]), numbers))
    assert (matrix.numbers() == numbers).all()
    assert [matrix[i] for i in (0, 4095, 4096, 8999)] == numbers[[0, 4095, 4096, 8999]].tolist()
    for n in (int(numbers[0]), 699, 5000):
        assert matrix.find(n) == np.flatnonzero(numbers == n).tolist()
        assert matrix.count(n, 100, 5000) == (numbers[100:5000] == n).sum()


@needs_vocabulary
def test_pieces(docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(VOCABULARIES, pieces.VOCABULARY)
    library = SentencePieceProcessor(model_file=path)
    rows = {r.doc_id: r for r in pieces.encode_documents(docs, path).collect()}
    for i, text in enumerate(_texts()):
        assert rows[i].ids == library.encode(text or ""), i
        assert rows[i].round_trip


@needs_vocabulary
def test_pieces_of_long_runs(spark):
    """Invented runs of letters or signs, too long for the lattice, after a character of the other kind."""
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(VOCABULARIES, pieces.VOCABULARY)
    library, draw = SentencePieceProcessor(model_file=path), random.Random(4)
    texts = ["".join([draw.choice(["", "a ", "a  "]), draw.choice("(\"7/é"), *draw.choices(kind, k=draw.randint(45, 90)), draw.choice(["", ") b", "x 1"])])
             for kind in ("theungandiosé", "0123456789", "=-_./()!*#", "ab1") for _ in range(100)]
    rows = pieces.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert [r.doc_id for r in rows if r.ids != library.encode(texts[r.doc_id]) or r.round_trip != (library.decode(r.ids) == texts[r.doc_id])] == []
    assert len(rows) == len(texts)


@needs_vocabulary
def test_units_of_many_texts_at_once():
    """Invented texts of letters, signs and spaces: their units are those that a pattern finds in each text by itself."""
    draw = random.Random(6)
    texts = ["", " ", "▁", *("".join(draw.choices("abé東😀\u0301 ▁\n7.(", k=draw.randint(0, 25))) for _ in range(2000)), "  ", ""]
    units, lengths, ends = pieces._units(texts)
    found = units.to_pylist()
    want = [regex.findall(r"▁*\p{L}+|▁*[^\p{L}▁]+|▁+", "▁" + t.replace(" ", "▁")) if t else [] for t in texts]
    assert [found[a:b] for a, b in zip([0, *ends], ends, strict=False)] == want
    assert lengths.tolist() == [len(u) for u in found]


def test_archives_of_repeated_pages(spark):
    """Each row gives one record, also when a page that revisits another is given twice."""
    given = [(1, "http://h/1", "<p>same</p>"), (2, "http://h/2", "<p>same</p>"), (2, "http://h/2", "<p>same</p>"), (1, "http://h/1", "<p>same</p>")]
    paths = warc.write_archives(spark.createDataFrame(given, "page_id long, url string, html string"), work_dir(spark, "warc"))
    got = [(r.record_id, r.record_type) for r in warc.read_archives(spark, paths).collect()]
    assert sorted(got) == [("urn:page:1", "response")] * 2 + [("urn:page:2", "revisit")] * 2


def test_viterbi_path(spark):
    """Against all ways to cut a word into pieces."""
    table = [(p, i, -float(i % 7) - 1) for i, p in enumerate(["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bb"])]
    scores = {p: s for p, _, s in table}
    units = ["".join(x) for n in (1, 3, 5) for x in itertools.product("abc", repeat=n)]
    rows = pieces.cut_units(spark.createDataFrame([(u,) for u in units], "unit string"), table, "unigram").collect()
    assert len(rows) == len(units)
    for unit, borders in rows:
        cuts = (sorted({0, len(unit), *x}) for n in range(len(unit)) for x in itertools.combinations(range(1, len(unit)), n))
        best = max(sum(scores.get(unit[a:b], -1e9) for a, b in itertools.pairwise(c)) for c in cuts)
        found = [i for i in range(len(unit) + 1) if borders >> i & 1]
        assert (found[0], found[-1], borders.bit_length()) == (0, len(unit), len(unit) + 1)
        assert sum(scores[unit[a:b]] for a, b in itertools.pairwise(found)) == best


def test_page_markup():
    """Invented pages: an apostrophe in an unquoted value, a quoted sign in a tag, and formulas."""
    assert pages.extract("<article><p><a title=Bob's>it is</a> all here, don't worry, and more</p></article>", None) == "it is all here, don't worry, and more"
    assert pages.extract("""<article><p title="a > b" lang='x>y'>one <b class = "c>d">two</b></p></article>""", None) == "one two"
    formula = "<math><mi>x</mi><mo>+</mo><mn>1</mn><annotation-xml>no</annotation-xml><annotation>no</annotation></math>"
    assert pages.extract(f"<article><p>Let {formula} be</p></article>", None) == "Let x+1 be"


def test_host_path_around_main():
    """What stands outside a page's ``main`` stays out, though the host's other pages have none."""
    page = "<div class=wrap><div>The site</div><p>Its claim in a few words</p><main><p>{}</p></main></div>".format("An article with enough text. " * 9)
    assert pages.extract(page, "/div.wrap") == ("An article with enough text. " * 9).strip()


def test_warc(spark):
    html = ["<p>é</p>", None, "<p>é</p>", "", "x\r\n\r\nWARC/1.1\r\n", "<p>é</p>"]
    rows = spark.createDataFrame([(i, None if i == 4 else f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    paths = warc.write_archives(rows, work_dir(spark, "warc"))
    got = {r.record_id: r for r in warc.read_archives(spark, paths).collect()}
    first = {}
    for i, h in enumerate(html):
        body, r = (h or "").encode(), got[f"urn:page:{i}"]
        seen = first.setdefault(body, i)
        assert (r.record_type, r.refers_to) == (("response", None) if seen == i else ("revisit", f"urn:page:{seen}"))
        assert (r.payload_bytes, r.payload_digest) == (len(body), "sha1:" + warc.sha1_base32(body))
        assert (r.payload and bytes(r.payload), r.intact) == ((body, True) if seen == i else (None, None)) or body == b""
    only = warc.read_archives(spark, paths, ("record_id", "record_type")).where("record_type = 'revisit'")
    assert only.count() == 3
    assert json.loads(json.dumps(paths)) == paths


def test_main_text(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Top</header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div class='post post-%d'><h1>A &amp; B</h1><p>Some  long\n text about things.<p>More"
            " &eacute;t&eacute; <b>bold</b> text here.<script>var t='</p>';</script></div><div id=comments><p>First!</div>"
            "<aside>Side</aside><form><input></form><footer>&copy; me</footer>")
    rows = [(i, "http://a.example/x", page % i) for i in range(3)] + [(3, None, None), (4, "::", "a < b & c"), (5, "http://a.example/", "<p>cut <a hr")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B\nSome long text about things.\nMore été bold text here."
    assert got == {0: (text, len(text)), 1: (text, len(text)), 2: (text, len(text)), 3: ("", 0), 4: ("a < b & c", 9), 5: ("cut", 3)}


LONG = "<p>" + "A long text about things. " * 20 + "</p>"


@pytest.mark.parametrize("html, want", [
    ("<div class='content-sidebar-wrap'><main><h1>A</h1>%s</main><div class=sidebar>Side</div></div>", "A\n%s"),
    ("<div class=logo>Site</div><div id=page class='menu-closed comments-open'><h1>A</h1>%s<div class=menu>Home</div></div>", "Site\nA\n%s"),
    ("<div class='lead'>%s</div><div class='no-sidebar'>B</div>", "%s\nB"),
    ("<div class=post><div class=entry-header><h1>A</h1></div>%s</div>", "A\n%s"),
    ("<header><h1>A</h1></header>%s<div class=site-header>Site</div>", "A\n%s"),
    ("<div class='w-widget w-widget-title'><h1>A</h1></div><div class='w-widget w-widget-text'>%s</div><div class=widget>Side</div>", "A\n%s"),
    ("<h1>A</h1><p>Short text.</p><div id=comments>%s</div>", "A\nShort text."),
])
def test_layout_named_after_page_parts(html, want):
    text = re.sub("<.*?>", "", LONG).strip()
    page = pages.Page(html.replace("%s", LONG))
    assert "\n".join(t for _, t in page.blocks) == want.replace("%s", text)


@pytest.mark.parametrize("html", [
    "<div class=menu>Home</div><div class=post><div class=title><h1>A</h1></div><p>Lead</p><div class=text>%s</div></div>",
    "<div class=post><div class=title><h1><a href=/a>A</a></h1></div><div class=x><p>Lead</p><div>%s</div></div></div>",
    "<p>Notice</p><main><p>A</p><div>Lead</div><article>%s</article></main>",
])
def test_no_text_is_left_beside_the_main_container(html):
    text = re.sub("<.*?>", "", LONG).strip()
    assert pages.extract(html.replace("%s", LONG), None) == f"A\nLead\n{text}"


def test_path_of_host_leaves_no_text_out(spark):
    usual = f"<div class=post><div class=text>{LONG}</div></div>"
    longer = f"<div class=post><div class=text>{LONG}</div><ul><li>One more point.</ul></div>"
    rows = [(i, "http://a.example/x", usual if i else longer) for i in range(4)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: got[1] + ("" if i else "\nOne more point.") for i in range(4)} and len(got[1]) > 500


def test_quality(spark):
    """Invented texts: bad ones carry strings of signs."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("aeiourtn", k=4))
    rows = [(i, " ".join(word() + ("$$$ ###" if i % 3 == 0 else "") for _ in range(draw.randint(20, 60)))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(9999, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    held = [r for r in got.values() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held) > 0


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    results = [exact_copies.find_exact_copies(empty), near_copies.near_copies(empty), shards.split_evenly(empty), mixture.mix_sources(empty),
               quality.score_quality(empty, labels), top_vectors.top_vectors(vectors), pages.main_texts(none),
               warc.read_archives(spark, warc.write_archives(none, work_dir(spark, "warc")))]
    if VOCABULARIES:
        results += [pieces.encode_documents(empty, os.path.join(VOCABULARIES, pieces.VOCABULARY)), token_files.read_token_files(
            token_files.write_token_files(empty, work_dir(spark, "tokens"), os.path.join(VOCABULARIES, token_files.VOCABULARY)))]
    assert [r.agg(F.count(F.lit(1))).first()[0] for r in results] == [0] * len(results)
