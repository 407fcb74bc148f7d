"""Page text, URL rules, tokens and pieces against the libraries, round trips and written-out cases."""

from __future__ import annotations

import os
import random
import tracemalloc
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from stationcast.llm.html_text import extract_main_text, main_text
from stationcast.llm.pieces import PieceModel, encode_documents
from stationcast.llm.token_files import read_token_files, write_token_files
from stationcast.llm.url_rules import SITE_RULES, judge_urls
from stationcast.llm.word_bpe import WordEncoder

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up fragments that exercise spaces, marks, letters with accents and other scripts.
FRAGMENTS = [*"abeinst XYZ.,!?'\"\n\t 12", "  ", "é", "é", " ", "İ", "漢", "🙂", "▁", "'ll", "the ", "tion"]


def random_texts(n: int) -> list[str | None]:
    rng = random.Random(7)
    return [None, "", " ", "a  b ", "x" * 3000, *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(n))]


def test_word_encoder_gives_the_ids_of_whole_texts():
    texts = [*random_texts(3000), "a<|endoftext|>b"]
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for text, ids in zip(texts, WordEncoder(WORD_BPE).encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_piece_ids_equal_the_librarys_and_decode_to_the_text():
    texts = random_texts(3000)
    model, library = PieceModel(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids = model.encode(pa.array(texts))
    for text, found in zip(texts, ids.to_pylist(), strict=True):
        assert found == library.encode(text or ""), repr(text)
    assert model.decode(ids).to_pylist() == [(t or "").replace("▁", " ") for t in texts]


def test_memory_for_a_text_without_spaces_grows_with_its_length():
    rng = random.Random(5)
    text = "".join(rng.choices("漢字仮名abc\n", k=20_000))
    model, library = PieceModel(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    model.encode(pa.array([text[:5000]]))
    tracemalloc.start()
    try:
        ids = model.encode(pa.array([text]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)]
    assert most < 1000 * len(text)


def test_a_batch_of_many_ids_is_decoded_in_little_memory():
    model = PieceModel(PIECES)
    text = "the station reports rain and wind " * 20
    ids = pa.array(model.encode(pa.array([text])).to_pylist() * 8_000, pa.list_(pa.int32()))
    tracemalloc.start()
    try:
        texts = model.decode(ids)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids.flatten()) > 900_000 and texts.to_pylist() == [text] * 8_000
    assert most < 40 << 20


def test_unigram_pieces_take_the_best_sum_of_scores(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    rng = random.Random(3)
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 12) if piece.type == 1 else 0.0
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as f:
        f.write(proto.SerializeToString())
    texts = ["the station reports rain", "inner tension", "a", "thin"]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert PieceModel(path).encode(pa.array(texts)).to_pylist() == [library.encode(t) for t in texts]


def test_encoded_documents_handle_nulls_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "two  words", "z")], "doc_id long, text string, ids string")
    rows = encode_documents(docs, PIECES).orderBy("doc_id", "n_ids").collect()
    assert [(r.doc_id, r.n_ids > 0, r.restored) for r in rows] == [(1, False, True), (2, False, True), (2, True, True)]
    assert encode_documents(docs.limit(0), PIECES).count() == 0


def test_token_files_keep_order_offsets_and_every_id(spark, tmp_path):
    texts = random_texts(60)
    rows = [(i * 7 % 65, text, "other") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    write_token_files(docs, str(tmp_path / "files"), WORD_BPE, end_id=1)
    found = {r.key: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    tokenizer, start = Tokenizer.from_file(WORD_BPE), 0
    for key, text, _ in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[key].start, found[key].n_tokens) == (start, len(ids))
        assert zlib.crc32(found[key].ids) == zlib.crc32(ids)
        start += len(ids)
    one = read_token_files(spark, str(tmp_path / "files"), only=21).collect()
    assert one == [found[21]]


def test_token_files_of_an_empty_table_are_empty(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "none"), WORD_BPE, end_id=1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


#: Made-up page with every kind of page furniture.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>First
 &nbsp; part <b>bold</b>.<div class="ad"><div>Buy</div> now</div><p>Second<br>line &lt;x&gt;</p></article>
<aside>Side</aside><div id="comments"><p>Reader says</p></div><form>Mail <input></form><footer>&copy; me</footer></body>"""


def test_main_text_is_the_article_without_page_furniture():
    assert main_text(PAGE) == "Head & line\n\nFirst part bold.\n\nSecond line <x>"
    plain = PAGE.replace("article>", "div>").replace("First", "First words of a longer paragraph")
    assert main_text(plain).startswith("Head & line\n\nFirst words")
    assert "cookies" not in main_text(plain) and "Reader" not in main_text(plain)


#: A made-up paragraph.
STORY = "<p>" + "Words of the story. " * 20 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="single right-sidebar"><article>{STORY}</article></body>',
        f'<body class="single right-sidebar">{STORY}</body>',
        f'<div class="sidebar-layout"><main>{STORY}</main></div>',
        f'<article><div class="elementor-widget">{STORY}</div></article>',
        f'<div class="page has-comments">{STORY}<div id="comments"><p>Reader says</div></div>',
        f'<article>{STORY}</article><div id="comments"><article>Reader says</article></div>',
        f'<form id="page">{STORY}<div class="ad">Buy</div></form>',
        f'<div><p class="notice">We use cookies{STORY}</div>',
        f'<ul><li class="ad">Buy<li>{STORY}</ul>',
        f'<table><tr class="ad"><td>Buy<tr><td>{STORY}</table>',
        f'<head><meta charset="utf-8"><body>{STORY}',
    ],
)
def test_furniture_names_and_left_out_end_tags_never_cost_the_text(page):
    assert main_text(page) == ("Words of the story. " * 20).strip()


def test_short_blocks_beside_a_long_one_are_kept():
    #: Made-up page without an article element, with a menu that has no name.
    menu = "".join(f'<li><a href="/{i}">Menu {i}</a></li>' for i in range(5))
    blocks = ["Title", "Short start.", "Long words. " * 350, "Cell 1", "Cell 2", "Cell 3", "After the table.", "The end.", "Source 1", "Source 2", "Source 3"]
    title, start, long, *cells, after, end, a, b, c = blocks
    rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
    sources = "".join(f'<li><a href="/s">{source}</a></li>' for source in (a, b, c))
    text = f'<h1><a href="/">{title}</a></h1><p>{start}</p><div class="ad">Buy</div><p>{long}</p><table>{rows}</table><p>{after}</p>'
    page = f'<body><ul>{menu}</ul>{text}<div class="ad">Buy</div><div></div><div></div><p>{end}</p><ul>{sources}</ul></body>'
    assert main_text(page).split("\n\n") == [block.strip() for block in blocks]
    assert main_text("<p>a</p><ul><li><a href='/'>b</a></ul>") == "a\n\nb"
    assert main_text(f"<ul>{menu}</ul>").startswith("Menu 0")


def test_pages_without_text_give_empty_texts(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, "", 5), (3, "u", "<nav>x</nav>", 5)], "page_id long, url string, html string, text int")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [("", 0)] * 3
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://a.example.com/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://WWW.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://m.www.example.com/en/#a", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://x.net/fr/9", "x.net", "/fr/9", "net/fr/", "block"),
        ("http://x.net/de/9", "x.net", "/de/9", None, "allow"),
        ("http://example.com?q=1", "example.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x"), (2, "http://a.org/", "x")], "page_id long, url string, host_key string")
    rows = judge_urls(pages, SITE_RULES).filter("page_id = 1").collect()
    assert [tuple(r) for r in rows] == [(1, host, path, rule, verdict)] * 2
    assert judge_urls(pages.filter(F.lit(False)), SITE_RULES).count() == 0


def test_only_block_elements_end_a_line_and_words_in_names_keep_article_parts():
    # A made-up article whose class names hold words of page furniture.
    page = (
        '<article><p>One <script>x("</p>")</script>line <label>of</label> <x-y>text</x-y>.</p>'
        '<section id="related-work"><p>Work.</p></section><table class="share-price"><tr><td>5</td></tr></table>'
        '<div class="cookie-notice">no</div><div class="share">no</div><!-- <script> --><p>End.</p></article>'
    )
    assert main_text(page).split("\n\n") == ["One line of text.", "Work.", "5", "End."]


@pytest.mark.parametrize("tail", ["<a" + "b" * 100_000, "<a " * 40_000, "<a href='" + "x" * 100_000, '<a "' * 30_000])
def test_pages_that_end_in_an_unclosed_tag_take_no_time(tail):
    start = time.perf_counter()
    assert main_text(f"<p>Text here.</p>{tail}") == "Text here."
    assert time.perf_counter() - start < 1
