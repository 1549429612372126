"""Operators of the training-data package against plain versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowledger.llm import (
    bpe, fingerprints, html_text, packing, quality_rules, simhash, suffix_dedup, token_counts, token_files, toxicity,
)
from rowledger.llm.tokenizer_files import text_encoder
from rowledger.session import fresh_folder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PASSAGE = " ".join(f"shared{i}" for i in range(40))
# Made up for the tests: odd white space, special strings, scripts, long runs.
TEXTS = [
    "", None, " ", "a  b", " x ", "don't 'r 're", "<|endoftext|>", "hi <|endoftext|> you", "漢字 テキスト", "é é", "A" * 700, "x\n \ny",
    "One two three. Four five six.\nSeven eight.", "One two three. Four five six.\nSeven eight.", f"start {PASSAGE} end", f"{PASSAGE} other",
    "ab" * 300, "word " * 2500,
]
ROWS = [(i if i != 9 else None, t, i) for i, t in enumerate(TEXTS)] + [(3, "a  b", 3)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns clash with names that the operators add.
    return spark.createDataFrame(ROWS, "doc_id long, text string, ids int").repartition(3)


def random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(["a", "b", " ", "  ", "\n", "'re", "!", "9", "é", "<|endoftext|>", "."], k=rng.randint(1, 12))) for _ in range(count)]


def test_byte_bpe_equals_the_library(docs):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    encoder = bpe.byte_encoder(path)
    for text in random_texts(500):
        assert np.frombuffer(encoder.encode([text])[0], "<i4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_equals_the_library(name):
    library, texts = Tokenizer.from_file(f"{FOLDER}/{name}"), [t or "" for t in TEXTS] + random_texts(500)
    for text, ids in zip(texts, text_encoder(f"{FOLDER}/{name}").encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_encoder_knows_every_early_character():
    path = f"{FOLDER}/word_bpe_49k.json"
    signs = [chr(i) for i in range(0x600) if not 0xD800 <= i < 0xE000]
    # Made up: each character alone, between letters and signs, and capitals that grow when lowered.
    texts = ["".join(signs), *(f"a{c}b .{c}. {c}{c}" for c in signs), "TAKSİ. ALİ/VELİ", "ΟΔΟΣ ΟΔΟΣ. Σ", "e\u0301 x'll '\u2028s", "½1²3"]
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, text_encoder(path).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_rank_encoder_equals_the_library():
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    encoder = bpe.rank_encoder(f"{FOLDER}/byte_bpe_50k.tiktoken", "<|endoftext|>")
    texts = [t or "" for t in TEXTS] + random_texts(500)
    texts.append("x<|endoftext|>" + " " * 600_000 + "y" + "\n" * 600_000)  # made up: too long for the library's pattern
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_of_every_prefix(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    exact = lambda text: [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    counter = token_counts.prefix_counter(path)
    for text in random_texts(300) + [t for t in TEXTS if t and len(t) < 100]:
        assert counter.table(text).tolist() == exact(text)
    texts = [" ".join(random_texts(20)) for _ in range(40)] + ["the unbelievable words, y'all're thr33 A" + "b" * 60]
    for text, table in zip(texts, token_counts.PrefixCounter(path).tables(texts), strict=True):
        assert table.tolist() == exact(text)
    counted = token_counts.prefix_token_counts(docs.where("doc_id = 12"), path)
    row = counted.select("text", "prefix_tokens", token_counts.characters_within(F.col("prefix_tokens"), 5).alias("fits")).first()
    assert row.fits == max(i for i, n in enumerate(exact(row.text)) if n <= 5)


@pytest.mark.parametrize("size", [1, 7, 64])
def test_packing_keeps_every_token_once(docs, size):
    encoder = f"{FOLDER}/byte_bpe_50k.json"
    pieces = packing.pack_texts(docs, lambda: text_encoder(encoder).encode, size=size).collect()
    sequences, found = {}, Counter()
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
        found[p.doc_id, p.doc_tokens] += p.length
    for sequence in sequences.values():
        end = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == end and len(p["ids"]) == 4 * p.length
            end += p.length
        assert end <= size and (end == size or end & (end - 1) == 0)
    library = Tokenizer.from_file(encoder)
    expected = Counter()
    for key, text, _ in ROWS:
        count = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        expected[key, count] += count
    assert found == expected


def test_fingerprints_alone_tell_how_like_texts_are(docs):
    """Against the shares of common paragraphs, counted from the texts."""
    rng = random.Random(8)
    lines = [f"Line {i} says {rng.random()}" for i in range(900)]
    texts = ["\n".join(lines[a:b]) for a, b in [(0, 0), (0, 1), (0, 900), (5, 900), (0, 20), (890, 900), (300, 600)]] + ["same\n" * 50, "same\n" * 70]
    own = [Counter(t.split("\n")) - Counter([""]) for t in texts]
    strings = fingerprints.fingerprints(list(map(fingerprints.paragraph_digests, texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(len(texts))]
    found = fingerprints.likeness([strings[i] for i, _ in pairs], [strings[j] for _, j in pairs])
    for (i, j), near in zip(pairs, found.tolist()):
        total = own[i].total() + own[j].total()
        assert near == pytest.approx(2 * (own[i] & own[j]).total() / total if total else 1)


def test_fingerprints_of_odd_texts(docs):
    made = fingerprints.with_fingerprints(docs, {"print": "text", "IDS": "text"}, {"near": ("print", "IDS")}).collect()
    assert len(made) == len(ROWS) and all(r.near == 1 for r in made)
    prints = {}
    for r in made:
        assert prints.setdefault(r.text or "", r.print) == r.print
    assert fingerprints.with_fingerprints(docs.limit(0), {"print": "text"}).count() == 0


@pytest.mark.parametrize("letters", ["abcdefgh ", "漢字仮名交文章例"])
def test_half_of_a_text_without_breaks_is_known_again(letters):
    rng = random.Random(2)
    text, other = ("".join(rng.choices(letters, k=6000)) for _ in range(2))
    old, new = fingerprints.fingerprints(list(map(fingerprints.paragraph_digests, [text, text[:3000] + other[:3000]])))
    assert 0.3 < fingerprints.likeness([old], [new])[0] < 0.7


def without_repeats(texts, length):
    """What is left of each text, and how many bytes are cut, by comparing all strings."""
    places = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                covered[i : i + length] = True
        left.append((bytes(b for b, cut in zip(text, covered) if not cut), int(covered.sum())))
    return left


@pytest.mark.parametrize("length", [4, 30, 200])
def test_repeated_strings_are_cut(docs, length):
    rows = suffix_dedup.remove_repeats(docs, length=length).collect()
    expected = Counter(without_repeats([(t or "").encode() for _, t, _ in ROWS], length))
    assert Counter((bytes(r.kept_text), sum(s.end - s.start for s in r.removed)) for r in rows) == expected


def test_long_repeats_are_cut(spark):
    line = "One line that stands here many thousand times.\n"
    texts = [line * 4200 + " ".join(map(str, range(500))) + line * 1400, "other"]
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    expected = without_repeats([t.encode() for t in texts], 200)
    assert sorted((bytes(r.kept_text), sum(s.end - s.start for s in r.removed)) for r in rows) == sorted(expected)


def test_many_equal_rows_are_cut_in_proportion(spark):
    text = "\n".join(f"Line {i} of a text that stands in the table 400 times." for i in range(800))
    rows = spark.createDataFrame([(1, text)] * 400, "doc_id long, text string").repartition(4)
    start = time.perf_counter()
    assert suffix_dedup.remove_repeats(rows).agg(F.sum(F.length("kept_text"))).first()[0] == 0
    assert time.perf_counter() - start < 60


def test_buckets_split_equal_leading_bytes():
    buckets = suffix_dedup.Buckets(4, [(5, 1), (5, 9), (8, 0)])
    first, second = np.array([1, 5, 5, 5, 7, 8, 9]), np.array([0, 0, 1, 9, 3, 0, 0])
    assert buckets.of(first, second).tolist() == [0, 0, 1, 2, 2, 3, 3]


def test_token_files_round_trip(spark, docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    manifest = token_files.write_token_files(docs, fresh_folder(spark, "tokens"), lambda: text_encoder(path, "<u2").encode, "doc_id", length=16, dtype="<u2")
    rows = token_files.read_token_files(spark, manifest, "doc_id").orderBy("start").collect()
    library = Tokenizer.from_file(path)
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (key, text, _) in zip(rows, ordered, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids, mask = token_files.TokenFile(manifest[0].path).sequence(0)
    assert len(ids) == len(mask) == 16 and mask[0]
    assert token_files.write_token_files(docs.limit(0), fresh_folder(spark, "tokens"), lambda: None, "doc_id") == []


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(d, plain_fingerprint(t)) for d, t, _ in ROWS]
    groups = [{i} for i in range(len(prints))]
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    least = [min((prints[k][0] for k in g if prints[k][0] is not None), default=None) for g in groups]
    assert Counter((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in rows) == Counter((d, p, c) for (d, p), c in zip(prints, least))


def test_close_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([values, values ^ np.uint64(1 << 40), values ^ np.uint64(3 << 10)]))
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    found = {tuple(sorted(p)) for a, b in simhash.close_pairs(values, 2, tile=64) for p in zip(a.tolist(), b.tolist())}
    assert found == {tuple(p) for p in near.tolist()}


def test_quality_counts_and_learned_rules(docs):
    assert quality_rules.text_counts("a b c a b c\nx #|\nx #|\n\n")[:5] == (10, 12, 4, 1, 6)
    rng = np.random.default_rng(2)
    columns = {"share": rng.random(3000), "noise": rng.random(3000)}
    junk = (columns["share"] > 0.7) | ((columns["share"] < 0.1) & (columns["noise"] > 0.5))
    rules = quality_rules.learn_rules(columns, junk)
    found = np.any([quality_rules._covered(rule, columns, 3000) for rule in rules], axis=0)
    assert (found == junk).mean() > 0.98
    assert quality_rules.learn_rules(columns, np.zeros(3000, bool)) == []
    judged = quality_rules.judge_quality(docs, [])
    assert judged.count() == len(ROWS) and not judged.where("kept and n_words < 50").count()


def test_toxicity_finds_words_of_confirmed_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):  # made up: a third of the toxic texts is confirmed
        toxic = i % 8 == 0
        words = rng.choices([f"w{k}" for k in range(300)], k=30) + (["Nasty!"] if toxic else [])
        rows.append((i, " ".join(words), toxic, (1 if toxic else 0) if i % 3 == 0 else None))
    table = spark.createDataFrame([*rows, (None, None, False, None)], "doc_id long, text string, truth boolean, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model)
    assert scored.where("(score >= 0.3) <> truth").count() < 15
    empty = toxicity.fit_toxicity(table.limit(0), table.limit(0).select("doc_id", "toxic"))
    assert 0 <= empty.score("anything") < 0.3


def test_visible_text(spark):
    page = (
        "<title>t</title><p>One<p hidden>no<p>two <b>th</b>ree<br>four<ul><li>a<li><p>b</p><ol><li>x<li>y</ol></ul>"
        "<table><tr><th>name<th>n<tr><td>long name<td>2</table><script>if (a < b) '</p>'</script><div style='display: none'>no</div>&lt;end&gt;"
    )
    assert html_text.visible_text(page) == (
        "One\n\ntwo three\nfour\n\n- a\n- b\n\n  1. x\n  2. y\n\nname       n\nlong name  2\n\n<end>"
    )
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None), (2, "<p>x"), (2, "<p>x"), (3, "<")], "page_id long, html string")
    assert sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect()) == [(1, ""), (2, "x"), (2, "x"), (3, "<")]


@pytest.mark.parametrize("body", ["<p>Hello", "Hello", "<body>Hello", "</head>Hello", "<my-part>Hello</my-part>"])
def test_head_ends_without_its_closing_tag(body):
    head = "<html><head>\n<meta charset=utf-8><title>T</title>\n<style>p {}</style><template><p>no</template>\n"
    assert html_text.visible_text(head + body) == "Hello"


@pytest.mark.parametrize("html, text", [
    ("<p>Note<textarea>\na &lt;b>\n  c</textarea>", "Note\na <b>\n  c"),
    ("Size<select><option>S<option selected>M<option>L</select>now", "Size M now"),
    ("<select><option disabled>Choose<optgroup label=g><option>S<option>M</select>", "S"),
    ("<select multiple><optgroup label=g><option>S<option label=Medium>M<optgroup label=h><option>L</select>", "g\nS\nMedium\nh\nL"),
    ("<svg><title>t</title><defs><text>no</text></defs><g><text>one <tspan>line</tspan><tspan x=0>two</tspan></text><text>3</text></g></svg>", "one line\ntwo\n3"),
])
def test_text_of_controls_and_drawings(html, text):
    assert html_text.visible_text(html) == text


def test_digest_of_ids(spark):
    row = spark.range(1).select(bpe.digest_of_ids(F.array(F.lit(1), F.lit(20))).alias("x")).first()
    assert row.x == hashlib.sha256(b"1,20").hexdigest()


@pytest.mark.parametrize("html, text", [
    ("<p class=it's>Hello", "Hello"),
    ("<p title='a > b'>x</p><a href=x?a=1&b='2>y</a>", "x\n\ny"),
    ("<table><tr><td><p>One</p><p>Two</p><ul><li>a<li>b</ul><td>side</table>", "One\n\nTwo\n\n- a\n- b\nside"),
    ("<table><tr><td colspan=300>wide<td>x<tr><td>a<td>b</table>", "wide     x\na     b"),
])
def test_attributes_and_cells(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("part", ["<a ", "<a x='", "<!", "</script ", "<b>", "<b></i>", "<div><b>", '<a x="', "<table><td>"])
def test_long_pages_take_time_in_proportion(part):
    """Made up: a megabyte of tags that nothing closes."""
    start = time.process_time()
    html_text.visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8


def test_one_wide_cell_does_not_widen_the_others():
    page = "<table><tr><td>" + "long " * 40_000 + "<td>x" + "<tr><td>a<td>b" * 2000 + "</table>"
    assert len(html_text.visible_text(page)) < 2 * len(page)
    far = "<table><tr>" + f"<td>{'w' * 80}" * 900 + "<tr><td colspan=899><td>x" * 2000 + "</table>"
    assert len(html_text.visible_text(far)) < 10 * len(far)
