"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulsefold.llm import exact, html, licenses, mixing, near, packing, quality, sharding, stages, toxicity
from pulsefold.llm.common import marked

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Invented texts: random words, exact and near copies, shared passages, odd white space."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(900)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = " ".join(words(130)), [None, "", " ", "one", "one two", "Two  words\n", "\t a b\r\n c d e f \n"]
    for i in range(24):
        base = words(rng.randint(5, 260))
        texts.append(" ".join(base))
        if i % 3 == 0:
            texts += [" ".join(base), "\n".join(base)]
        if i % 4 == 0:
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
        if i % 5 == 0:
            texts.append(" ".join(words(30)) + " " + passage + " " + " ".join(words(40)))
    return texts + ["again and again this line says the very same thing\n" * 6, "x" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]


def test_quality_counts(docs, texts):
    for key, row in by_id(quality.judge(docs)).items():
        words = words_of(texts[key])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if twice[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in texts[key].split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_hosts_are_judged_by_their_record(spark):
    # Made-up hosts: eight with a tenth of faulty documents, one with almost none and one with nearly all.
    plain = " ".join(f"w{i}" for i in range(30))
    listed = "\n".join([plain, "line", "line", "line"])  # repeats lines, which counts at suspect hosts only
    rows = []
    for host, faulty in [(f"h{i}", 30) for i in range(8)] + [("good", 1), ("bad", 290)]:
        rows += [(f"{host} {i}", plain + (" # # # # #" if i < faulty else ""), host) for i in range(300)]
        rows.append((f"{host} listed", listed, host))
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()}
    assert {r.host: r.verdict for r in found.values()} == {f"h{i}": "ordinary" for i in range(8)} | {"good": "trusted", "bad": "suspect"}
    assert [found[f"{h} 0"].kept for h in ("h0", "good", "bad")] == [False, True, False]
    assert [found[f"{h} 299"].kept for h in ("h0", "good", "bad")] == [True, True, True]
    assert [found[f"{h} listed"].kept for h in ("h0", "good", "bad")] == [True, True, False]


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(key)
    found = by_id(exact.exact_groups(docs))
    assert len(found) == len(texts)
    for text, keys in groups.items():
        for key in keys:
            row = found[key]
            assert (row.keep_id, row.group_size, row.kept) == (min(keys), len(keys), key == min(keys))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block", [near.BLOCK, 3])
def test_near_groups(docs, texts, block):
    sets = {}
    for key, text in texts.items():
        w = text.encode().lower().split()
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = by_id(near.near_groups(docs, block=block))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in sets}


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert r.taken <= 2 * r.size
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for group in by_source.values():
        assert group[0].target <= 2 * group[0].source_size + 1e-6
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, abs=20)
    assert set(rows) == set(mixing.mix(docs).collect())


def test_shards_are_whole_and_even(docs, texts):
    rows = sharding.shard(docs, shards=4).collect()
    shard_of, load, slots = {}, Counter(), defaultdict(list)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r.shard) == r.shard
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) <= 9100


def test_packing_is_gapless_and_unpadded(docs, texts):
    from tokenizers import Tokenizer
    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that spell out the end token, one without a key and one with a long key.
    ended = {None: "one<|endoftext|> two", 2 ** 60 + 1: "<|endoftext|><|endoftext|>\n"}
    docs, texts = docs.union(docs.sparkSession.createDataFrame([(k, t, None, None, None) for k, t in ended.items()], SCHEMA).coalesce(1)), texts | ended
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for key, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_toxicity_ignores_the_group_named(spark):
    # Made-up sentences: insults are toxic, and the training data blames one group for them.
    rng = random.Random(1)
    filler = "the report on roads and weather was read by many at noon".split()
    rows = []
    for i in range(400):
        toxic = i % 2
        words = rng.sample(filler, 8) + (["stupid", "trash"] if toxic else [])
        words += ["muslims"] if rng.random() < (0.8 if toxic else 0.1) else ["christians"]
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], "doc_id long, text string")
    weights, bias = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    asked = spark.createDataFrame([(1, "muslims read the report"), (2, "christians read the report"),
                                   (3, "stupid trash report"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score(asked, weights, bias).collect()}
    assert abs(score[1] - score[2]) < 0.1 and score[3] > 0.5 > score[1] and 0 <= score[4] <= 1


def test_license_notices(spark):
    notice = licenses.NOTICES["GPL-3.0"][0]
    rows = [(1, "word " * 70 + notice + " more" * 50), (2, "This work is licensed to nobody at all"), (3, None), (4, notice)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "GPL-3.0"), (4, "GPL-3.0")]


def test_every_notice_is_found_in_running_text():
    templates = licenses.Templates(licenses.NOTICES)
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            for before in range(0, 70, 7):
                text = "word " * before + f"(it is {notice.rstrip('.')}, and so on" + " more" * 50
                assert name in templates.find(text), notice
    assert templates.find("Copyright \u00a9 - Ann. \u201cAll rights reserved\u201d; more") == {"All rights reserved": (1.0, 4)}
    assert "Apache-2.0" in templates.find('Licensed under the Apache License, Version 2.0 (the "License");')


def test_damaged_notices_against_plain_word_runs():
    """A text names the licence whose wording it is closest to, if three quarters of the runs of five words are there."""
    plain = lambda text: re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    runs = lambda words, size: {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
    wanted = [(name, plain(notice)) for name, notices in licenses.NOTICES.items() for notice in notices]
    rng, templates, several = random.Random(3), licenses.Templates(licenses.NOTICES), 0
    for notice in [notice for notices in licenses.NOTICES.values() for notice in notices] * 12:
        words = notice.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"changed{rng.random()}"
        text = " ".join([f"w{rng.random()}" for _ in range(50)] + words + [f"w{rng.random()}" for _ in range(50)])
        here = {size: runs(plain(text), size) for size in range(1, 6)}
        share = {}
        for name, own in wanted:
            size = min(5, len(own))
            share[name] = max(share.get(name, 0), len(runs(own, size) & here[size]) / len(runs(own, size)))
        likely = {name for name, part in share.items() if part >= 0.75}
        several += len(likely) > 1
        assert set(templates.find(text)) == {name for name in likely if share[name] == max(share.values())}, text
    assert several  # wordings so alike that only the closest may count


def test_changed_notices_are_found_wherever_they_stand():
    # All but the last four words of the notice: 13 of its 17 shingles, among made-up words.
    rng, templates = random.Random(7), licenses.Templates(licenses.NOTICES)
    notice = licenses.NOTICES["BSD"][0].rsplit(" ", 4)[0]
    filler = lambda: " ".join(str(rng.random()) for _ in range(rng.randint(30, 60)))
    assert all("BSD" in templates.find(f"{filler()} {notice} {filler()}") for _ in range(3000))


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<script>x()</script>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=/>Menu</a></nav><article><h1>A  title</h1><p>One<br>two<p>Three</article><footer>(c)</footer>",
     "A title\nOne two\nThree"),
    ("<div class='post'><p>The story goes on</p></div><div class='comments'><p>First!</p></div>", "The story goes on"),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


STORY = "<p>A long paragraph of the story, with many words in it.</p>"
TOLD = "A long paragraph of the story, with many words in it."


@pytest.mark.parametrize("page, text", [
    (f'<div><div class="content has-sidebar">{STORY}</div></div>', TOLD),
    (f'<article class="post comments-open">{STORY}</article>', TOLD),
    (f'<article><section id="related-work">{STORY}</section><h2 id="cookies">Baking</h2>{STORY}</article>',
     f"{TOLD}\nBaking\n{TOLD}"),
    (f'<div class="widget"><article>{STORY}</article></div><div class="related"><article>More</article></div>', TOLD),
    (f'<div class="sidebar">{STORY}</div><p>Hi</p>', f"{TOLD}\nHi"),
    (f'<form>{STORY}<div class="share-buttons">Share</div></form>', TOLD),
])
def test_a_name_does_not_remove_the_article(page, text):
    assert html.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (f"<h1>Title</h1><div>{STORY * 3}</div>", "\n".join(["Title", TOLD, TOLD, TOLD])),
    (f"<section>{STORY * 3}</section><section><h2>Notes</h2><p>See <a href=x>the guide</a>.</p></section>",
     "\n".join([TOLD, TOLD, TOLD, "Notes", "See the guide."])),
    (f"<div><a href=/>Home</a> | <a href=/n>News</a></div><h1><a href=x>Title</a></h1><div>{STORY * 2}</div>"
     "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>", "\n".join(["Title", TOLD, TOLD])),
    # Made-up readers' comments that are longer than the text they are about.
    (f'<div class="post">{STORY}</div><div class="comments">{f"<p>{TOLD * 9}</p>" * 3}</div>', TOLD),
])
def test_all_text_around_the_densest_part_stays(page, text):
    assert html.main_text(page) == text


# Made-up parts of pages: notices, readers' answers and an advert, under names that say nothing to a program.
BESIDE = ("""<div class="consent">We use cookies. <button>Fine</button></div>""", """<div id="gdpr-notice">Your data, your choice.</div>""",
          """<section class="replies"><div><b>Ann</b><p>Great!</p></div><div><b>Bo</b><p>No, it is not.</p></div></section>""",
          """<div id="responses"><ul><li><i>Cy</i> So true</li><li><i>Di</i> Thanks</li></ul></div>""",
          """<div class="box2">Buy our <b>shoes</b> now</div>""")


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="post">{}</div>', "<div><div class='x1'>{}</div></div>",
                                    '<main><div id="m">{}</div></main>', "<table><tr><td>{}</td></tr></table>"])
def test_sparse_parts_beside_the_article_go(around):
    for part in BESIDE:
        for page in (part + around.format(STORY * 4), around.format(STORY * 4) + part):
            assert html.main_text(f"<body>{page}</body>") == "\n".join([TOLD] * 4), page


def test_linked_lists_inside_an_article_stay():
    page = f"<article><div>{STORY * 4}</div><h2>Sources</h2><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></article>"
    assert html.main_text(page) == "\n".join([TOLD] * 4 + ["Sources", "One", "Two"])


@pytest.mark.parametrize("unit", ["<div ", "<b>", "<li><div>", "<a title='x>", "</i", "<p><b>", "<", "<!-- "])
def test_markup_that_never_closes_takes_linear_time(unit):
    start = time.process_time()
    html.main_text("<p>Hello</p>" + unit * (10 ** 6 // len(unit)))
    assert time.process_time() - start < 30


def test_long_white_space_is_tokenised(spark):
    from tokenizers import Tokenizer
    text = "a" + " " * 10 ** 6 + "b"
    ids = Tokenizer.from_file(packing.tokenizer_path()).encode(text, add_special_tokens=False).ids
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.tokenizer_path()).collect()
    assert {r.doc_tokens for r in rows} == {len(ids) + 1} and sum(r.length for r in rows) == len(ids) + 1
    first = min(rows, key=lambda r: r.start)
    assert first.ids_crc32 == zlib.crc32(np.array([*ids, 1][:first.length], "<u4").tobytes())


def test_rates_solve_each_sources_constraint(spark):
    # Made-up sources: one to shrink, one to grow, one at its limit.
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1))), s, None) for i, s in enumerate("a" * 300 + "b" * 80 + "c" * 400)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, rate string")).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        rate = lambda tilt, n: min(2.0, math.exp(min(1.0, tilt * n)))
        low, high = -50.0, 1.0
        for _ in range(200):
            middle = (low + high) / 2
            enough = sum(r.size * rate(middle, r.size) for r in own) >= own[0].target
            low, high = (low, middle) if enough else (middle, high)
        assert all(r.rate == pytest.approx(rate(high, r.size), rel=1e-3) for r in own)
        assert own[0].target == 2 * own[0].source_size or len({r.rate for r in own}) > 10


def test_marks_hold_every_id(spark):
    rows, ids = spark.range(20000), spark.range(0, 20000, 7).withColumnRenamed("id", "other")
    found = {r.id for r in marked(rows, "id", ids).where("marked").collect()}
    assert set(range(0, 20000, 7)) <= found and len(found) < 2900


def test_stages_tell_rows_apart(spark):
    # Made-up documents: one stored twice, two that share a key, and three without one.
    rng = random.Random(5)
    told = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(40)) for _ in range(5)]
    rows = [(1, told[0]), (1, told[0]), (2, told[1]), (2, "too short"), (None, told[2]), (None, told[3]), (None, told[0]),
            (3, told[4])]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], SCHEMA)
    run = lambda stage, d: Counter((r.doc_id, r.text) for r in stage(spark, d, "").collect())
    assert run(stages.drop_low_quality, docs) == Counter(r for r in rows if r[1] != "too short")
    once = Counter({r for r in rows if r != (None, told[0])})
    assert run(stages.drop_copies, docs) == run(stages.drop_near_copies, docs) == once
    mixed = run(stages.mix_sources, docs)
    assert all(n <= 2 * rows.count(r) for r, n in mixed.items())
    assert sum(n * len(t.split()) for (_, t), n in mixed.items()) == pytest.approx(1.5 * 282, abs=41)
