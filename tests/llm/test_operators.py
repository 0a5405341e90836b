"""Training-data operators against brute force on small rows, with odd ones: nulls, empty and long texts, repeats."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from streamlens.llm import conversations as chat
from streamlens.llm import (
    embedding_groups,
    extraction,
    line_quality,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    storage,
    templates,
    tokens,
    toxicity,
)

TEXTS = "doc_id long, text string, row string, n_removed long"  # two names that operators use themselves


def made_up_texts() -> list[str | None]:
    """Made-up words: edited copies, a shared passage, and odd texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7)))
    texts: list[str | None] = []
    shared = " ".join(word() for _ in range(40))
    for _ in range(8):
        words = [word() for _ in range(120)]
        texts.append(" ".join(words))
        for edits in (1, 4, 12):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(120)] = word()
            texts.append(" ".join(copy))
        texts.append(f"{word()} {shared} {word()}\n{word()}")
    long = " ".join(word() for _ in range(20_000))
    return [*texts, texts[0], None, "", " \n ", "one", "x" * 60, "x" * 70, long, long]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i * 3 % 101, text, "a", i) for i, text in enumerate(made_up_texts())]
    rows += [rows[0], (None, rows[0][1], None, None)]  # a repeated row, and one without an id
    return spark.createDataFrame(rows, TEXTS), rows


def test_near_duplicates_equal_all_pairs(spark, texts):
    frame, rows = texts
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").split()
        if doc is not None and words:
            sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(spark, frame).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.component_id == group.get(row.doc_id, row.doc_id)
        assert row.kept == (row.component_id == row.doc_id)


def test_repeated_passages_equal_every_window(spark, texts):
    frame, rows = texts
    owner: dict[bytes, int] = {}
    for doc, text, *_ in rows:
        data = (text or "").encode() if doc is not None else b""
        for i in range(len(data) - 49):
            owner[data[i : i + 50]] = min(doc, owner.get(data[i : i + 50], doc))
    got = {(r.row.doc_id, r.row.n_removed): r for r in repeated_text.remove_repeats(spark, frame).collect()}
    for doc, text, _, number in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49 if doc is not None else 0):
            if owner[data[i : i + 50]] < doc:
                gone[i : i + 50] = True
        row = got[doc, number]
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(data), gone.sum(), bytes(b for b, g in zip(data, gone) if not g))


def test_finding_repeats_takes_little_memory_at_a_time():
    draw = random.Random(6)
    made_up = [draw.randbytes(2000).hex() for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": made_up})
    tracemalloc.start()
    try:
        asked = sum(rows.num_rows for rows in repeated_text._questions(iter([batch]), repeated_text._all_runs, 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert asked >= 4 and peak < 80 << 20, peak


@pytest.mark.parametrize("carry", [False, True])
def test_texts_are_sent_to_python_once(spark, carry):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, source string")
    lengths = storage.map_texts(docs, lambda: lambda texts: [pa.array([len(t or "") for t in texts])], "size long", carry)
    assert sorted((row.doc_id, row.size) for row in lengths.collect()) == [(1, 3), (2, 0)]
    assert not carry or sorted(tuple(row.document) for row in lengths.collect()) == [(1, "a b", "x"), (2, None, "y")]
    sent = lengths._jdf.queryExecution().optimizedPlan().children().head().schema().simpleString()
    assert sent.count("text:") == 1, sent


def test_packing_places_every_token_once(spark, texts):
    frame, rows = texts
    definition = tokens.tokenizer_from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(spark, frame, length=256).collect()
    lengths = [len(ids) + 1 for ids in tokens.ChunkEncoder(definition).encode([r[1] for r in rows])]
    assert sum(p.length for p in pieces) == sum(lengths)
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for own in by_sequence.values():
        end = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 256
    assert len(by_sequence) <= 1.05 * sum(lengths) / 256 + 1


def test_packing_needs_one_python_process_a_task(spark, texts, monkeypatch):
    plans, save = [], packing.RunFolder.save
    monkeypatch.setattr(packing.RunFolder, "save", lambda self, df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or save(self, df, name))
    assert packing.pack_documents(spark, texts[0]).count() >= len(texts[1])
    assert plans and all(plan.count("MapIn") == 1 for plan in plans), plans


def test_tokens_round_trip_and_offsets(spark, texts):
    frame, rows = texts
    definition = tokens.tokenizer_from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = tokens.encode(frame, definition)
    back = sorted(bytes(r.data) for r in tokens.decode(encoded, definition).collect())
    assert back == sorted((r[1] or "").encode() for r in rows)
    split = tokens.encode(spark.createDataFrame([(1, "é \U0001f600!")], "doc_id long, text string"), definition).first()
    assert split.starts[0] == 0 and split.starts == sorted(split.starts) and split.starts[-1] == 3


def test_embeddings_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.05 * draw.normal(size=16)).tolist(), i % 3) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 16, 0)]
    rows += [(205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [], 0), (None, rows[0][1], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i is not None and label is not None and (i < 203)}
    label = {i: l for i, _, l in rows}
    linked = {a: {b for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98} for a in unit}
    got = embedding_groups.near_equal_groups(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    for row in got:
        reached, new = {row.vec_id}, {row.vec_id}
        while new:
            new = {b for a in new for b in linked.get(a, ())} - reached
            reached |= new
        assert (row.n_links, row.component_id) == (len(linked.get(row.vec_id, ())), row.vec_id if row.vec_id is None else min(reached))


def test_pages_lose_menus_notices_and_comments(spark):
    page = """<html><head><title>no</title><script>var a = "</p><p>no";</script></head><body><nav><a href=x>no</a></nav>
      <div class="cookie-notice">no</div><article><h1>Title &amp; more</h1><p>One  <b>bold</b>\n<i>word<p>Two&nbsp;<a href=y>link</a>
      <form><input>no</form><div class="comments"><p>no</p></div></article><aside>no</aside><footer>no</footer>"""
    plain = "<body><div class=menu>no</div><div class=box><p>Only &lt;text&gt; here</p></div></body>"
    rows = [(1, "http://a.test/1", page), (2, "http://a.test/2", page), (3, "http://b.test", plain), (4, None, plain), (5, "http://a.test/3", None), (6, "x", "")]
    got = {r.page_id: r.text for r in extraction.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Title & more\n\nOne bold word\n\nTwo link"
    assert got == {1: article, 2: article, 3: "Only <text> here", 4: "Only <text> here", 5: "", 6: ""}


def page_texts(spark, pages: list[str], host: str = "a.test") -> list[str]:
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    frame = extraction.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in frame.orderBy("page_id").collect()]


@pytest.mark.parametrize("around", [
    '<body class="right-sidebar"><div class="box">{}</div>',
    '<body><header><p>Site</p></header><div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">no</div></div>',
    '<body><form id="search"><div class="layout">{}</div></form>',
    '<body><div class="no-sidebar">{}</div>',
])
def test_layout_names_around_an_article_keep_its_text(spark, around):
    pages = [around.format(f"<p>Text number {i} of this site</p><div class=comments>no</div>") for i in range(4)]
    assert page_texts(spark, pages) == [f"Text number {i} of this site" for i in range(4)]


def test_linked_headlines_and_source_lists_stay(spark):
    page = '<body><article><h1><a href="/{0}">Title {0}</a></h1><p>Text number {0} of this site</p><ul class="sources"><li><a href="/s">Source {0}</a></ul></article>'
    assert page_texts(spark, [page.format(i) for i in range(4)]) == [f"Title {i}\n\nText number {i} of this site\n\nSource {i}" for i in range(4)]


def test_text_that_all_pages_of_a_host_repeat_is_template(spark):
    page = "<body><article><h1>Title {0}</h1><p>Get our letter<p>Text number {0} of this site, long enough<p>{1}<p>Written by us</article>"
    shared = ["Said on two pages", "Said on two pages", "Said once", "Said here"]
    expected = [f"Title {i}\n\nText number {i} of this site, long enough\n\n{line}" for i, line in enumerate(shared)]
    assert page_texts(spark, [page.format(i, line) for i, line in enumerate(shared)]) == expected
    copies = page_texts(spark, [page.format(1, "Copied")] * 4, "b.test")
    assert copies == ["Title 1\n\nGet our letter\n\nText number 1 of this site, long enough\n\nCopied\n\nWritten by us"] * 4


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="c1">{}</div><div class="c2"><a href="/">Home</a></div>'])
def test_repeated_headings_and_names_with_listed_words_stay(spark, around):
    page = (
        '<h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs and {0} spoons of flour</ul><h2 id="social-impact">Method</h2>'
        '<p class="share-price">Costs {0} in all<div class="related-work"><p>Stir it for {0} minutes, then wait</div>'
        '<div class="comment-list"><p>no {0}</div><h2>Our letter</h2><p>Write to us</p>'
    )
    expected = "Dish {0}\n\nIngredients\n\n{0} eggs and {0} spoons of flour\n\nMethod\n\nCosts {0} in all\n\nStir it for {0} minutes, then wait"
    pages = [f"<body><div class=menu><a href=/>Home</a></div>{around.format(page.format(i))}" for i in range(5)]
    assert page_texts(spark, pages) == [expected.format(i) for i in range(5)]


def test_repeated_rows_and_other_columns_of_pages(spark):
    long = "<p>" + "word " * 200_000
    rows = [(1, "http://a.test", long, "x", 1), (1, "http://a.test", long, "x", 1), (None, None, "<p>Text", None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string, `a.b` int")
    assert sorted(r.n_chars for r in extraction.extract_pages(spark, frame).collect()) == [4, 999_999, 999_999]


def test_template_classes_are_in_order_and_nest():
    assert extraction.template_blocks(list("axbyc"), [["a", "b", "c"], ["x"]]) == {0, 1, 2, 4}
    assert extraction.template_blocks(list("bxa"), [["a", "b"]]) == set()
    assert extraction.template_blocks(list("axby"), [["a", "b"], ["x", "y"]]) == {0, 2}


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's control strings.
    rows = [(1, 1, "assistant", "a\\ ### </turn>"), (1, 0, "us###er", "\\</turn>\n\\"), (2, 0, None, None), (2, 1, "assistant", "\\"), (2, 1, "assistant", "\\")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame)).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("us###er", "\\</turn>\n\\"), ("assistant", "a\\ ### </turn>")]
    assert got[1].learned == "a\\ ### </turn>" and got[2].learned == "\\\\" and len(got[2].turns) == 3


def test_templates_fold_constants_and_refuse_what_they_do_not_know():
    upper = {"upper": str.upper}
    assert templates.fold(templates.parse('a{{ "b" ~ "c" | upper }}{% if "x" == "y" %}no{% else %}d{% endif %}'), upper) == [templates.Constant("abCd")]
    for source in ("{{ x.__class__() }}", "{{ x | system }}", "{% for a in b %}", "{% import os %}", "{{ }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(source, upper)


def test_word_order_counts_for_quality(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[(i + k) % 60] for k in range(60)) if i % 2 else " ".join(draw.sample(words, 60)) for i in range(240)]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    got = quality_rules.quality_verdicts(frame, labels).where("doc_id >= 160").collect()
    assert sum(r.kept == bool(r.doc_id % 2) for r in got) >= 76


def test_token_digests_equal_those_of_another_library(spark, texts):
    frame, rows = texts
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        starts = np.array(plain.decode_with_offsets(ids)[1] if ids else [], "<i4")
        expected.append((doc or 0, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()), digest(starts.tobytes())))
    got = tokens.token_digests(frame, tokens.tokenizer_from_ranks(path)).collect()
    assert sorted((row[0] or 0, *row[1:]) for row in got) == sorted(expected)
    assert tokens.token_digests(frame.where("false"), tokens.tokenizer_from_ranks(path)).count() == 0


def test_quality_counts(spark):
    text = "a b c a b c d\nx # y\nx # y\n\n\n"
    model = quality_rules.QualityModel(np.zeros(quality_rules.WIDTH), 0.0, 0.0, 40.0)
    frame = spark.createDataFrame([(1, text), (2, None), (3, "w " * 60), (4, " ".join(map(str, range(60))))], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:8] for r in quality_rules.assess(frame, model).collect()}
    assert got == {
        1: (13, 13, 2, 1, 12, True, False), 2: (0, 0, 0, 0, 0, True, False),
        3: (60, 60, 0, 0, 60, True, False), 4: (60, 110, 0, 0, 0, False, True),
    }


@pytest.mark.parametrize("operator, label", [(toxicity.toxicity_scores, "toxic"), (line_quality.line_quality_scores, "quality")])
def test_held_out_labels_are_predicted(spark, data_root, operator, label):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (storage.read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = storage.fold(labels["doc_id"], 4) == 2
    scores = operator(documents, labels, ~held_out).join(labels.where(held_out), "doc_id")
    right = scores.selectExpr(f"avg(cast((score >= 0.7) = ({label} = 1) as int)) as share").first().share
    assert right > 0.97


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicate_groups(spark, none).count() == 0
    assert repeated_text.remove_repeats(spark, none).count() == 0
    assert packing.pack_documents(spark, none).count() == 0
    assert quality_rules.quality_verdicts(none, labels).count() == 0
    assert line_quality.line_quality_scores(none, labels).count() == 0
    assert toxicity.toxicity_scores(none, labels).count() == 0
    assert embedding_groups.near_equal_groups(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert extraction.extract_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_both_encoders_give_the_library_ids(texts):
    from tokenizers import Tokenizer

    definition = tokens.tokenizer_from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    own = [r[1] or "" for r in texts[1]] + ["a  b \n c\t d  ", "<|endoftext|> it's 12  x", "　 你好  \U0001f600"]
    expected = [library.encode(text, add_special_tokens=False).ids for text in own]
    for encoder in (tokens.ChunkEncoder(definition), tokens.RankEncoder(definition)):
        assert [ids.tolist() for ids in encoder.encode(own)] == expected
