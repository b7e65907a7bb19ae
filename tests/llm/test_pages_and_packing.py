"""Archives, page text, near duplicates, quotations and packing."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tabularis.llm.html_text import align, expression, extract_text, from_json, page_tree, to_json
from tabularis.llm.packing import VOCABULARY, pack_documents, plan_sequences, solve_patterns
from tabularis.llm.quotations import build_conversations, mail_conversations
from tabularis.llm.simhash import fingerprint, near_duplicates
from tabularis.llm.warc import WarcError, archived_pages, read_archive, write_archive, _record
from tests.conftest import folder
from tests.llm.conftest import prose


def test_archive_round_trip_and_checks():
    date = "2024-05-01T12:00:00Z"
    rows = [{"record_id": str(k), "url": f"http://a/\r\nX: {k}", "date": date, "refers_to": None, "payload": prose(60, k).encode()}
            for k in range(300)] + [{"record_id": "r", "url": None, "date": date, "refers_to": "5", "payload": b""}]
    content = write_archive([_record(r) for r in rows])
    assert content.startswith(b"\x5d\x2a\x4d\x18")
    back = list(read_archive(content))
    assert [r["payload"] for r in back[:300]] == [r["payload"] for r in rows[:300]]
    assert (back[-1]["record_type"], back[-1]["refers_to"], back[-1]["payload"]) == ("revisit", "5", None)
    with pytest.raises(WarcError):
        list(read_archive(content[:-3]))  # cut off for the test
    wrong = _record(rows[0]).replace(b"river", b"rIver", 1)  # corrupted for the test
    with pytest.raises(WarcError):
        list(read_archive(write_archive([wrong])))
    assert list(read_archive(b"")) == []


def test_records_of_other_writers_are_read():
    """An archive as crawlers write it, made up for the test: warcinfo, request, and a response without a length."""
    def record(kind, content_type, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n"
                f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    records = [record("warcinfo", "application/warc-fields", b"software: test\r\n"),
               record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
               record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>page</p>")]
    got = [(r["record_type"], r["payload"], r["payload_bytes"]) for r in read_archive(write_archive(records))]
    assert got == [("warcinfo", b"software: test\r\n", 16), ("request", b"", 0), ("response", b"<p>page</p>", 11)]
    with pytest.raises(WarcError):
        list(read_archive(write_archive([records[0].replace(b"WARC-Date", b"Date")])))


def test_archived_pages_point_to_the_largest_equal_page(spark):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(folder("odd") + "/pages.parquet").collect()}
    largest = {}
    for k, page in pages.items():
        largest[page] = max(k, largest.get(page, k))
    for r in archived_pages(spark, folder("odd")).collect():
        other = largest[pages[r.page_id]]
        assert r.refers_to == (None if other == r.page_id else other)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        page = pages[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(page), base64.b32encode(hashlib.sha1(page).digest()).decode())


def wrapper(*pages):
    first, *rest = (page_tree(p)[0] for p in pages)
    for page in rest:
        align(first, page)
    assert to_json(from_json(to_json(first))) == to_json(first)
    return expression(first)


def test_wrappers_keep_the_order_of_siblings():
    nav = "<nav><a href=x>Home</a></nav>"
    assert wrapper(f"<body>{nav}<article><p>one<p>two</article></body>", f"<body>{nav}<article><h2>t</h2><p>one</article></body>") == (
        "<body><nav>=</><article><h2>=</>?<p>=</><p>=</>?</></>")
    assert wrapper("<div>Site</div><div>a</div><div>(c)</div>", "<div>Site</div><div>b</div><div>c</div><div>(c)</div>") == (
        "<div>=</><div>#</>+<div>=</>")


def test_changing_text_without_any_names(spark):
    """What a page says is found by comparison alone: random pages made up for the test between template texts."""
    rng, rows, want = random.Random(5), [], {}
    for site in range(6):
        top, end = [f"Site {site}", "Read the news every day"], [f"Imprint of {site}", "All rights reserved"]
        for k in range(8):
            story = [f"Story {site} {k} {n} " + prose(12, rng.randrange(99)) for n in range(rng.randrange(1, 6))]
            tags = [rng.choice(["div", "p"]) if n else "div" for n in range(len(story))]
            body = [*((t, "div") for t in top), *zip(story, tags), *((t, "div") for t in end)]
            rows.append((site * 10 + k, f"http://s{site}/", "".join(f"<{tag}>{text}</{tag}>" for text, tag in body)))
            want[site * 10 + k] = "\n".join(story)
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)).collect()
    assert {r.page_id: r.main_text for r in got} == want


def test_deep_pages_quoted_brackets_comments_and_adverts(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    pages = ["<p title='a > b'>next", "<article><p>Text</p><ol class='comment-list'><li>nice</li></ol></article>",
             "<article><p>Text <span class=\"advert\">Buy <span>now</span></span> goes on</p></article>", deep, f'{deep}<p title="open>x']
    rows = [(k, f"http://h{min(k, 3)}/", page) for k, page in enumerate(pages)]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {0: "next", 1: "Text", 2: "Text goes on", 3: "deep", 4: 'deep\nx'}


def test_main_text(spark):
    def page(k):
        return (f"<html><head><title>t</title></head><body><header>Site</header><div class='menu'>Home</div><article>"
                f"<h1>Title {k}</h1><p>A &lt;b&gt;\n  &amp; c{k}<p>last <b>bold</b><script>var a='<p>no</p>'</script>"
                f"<div id=comments>nice!</div></article><aside>more</aside><footer>(c)</footer></body></html>")
    rows = [(k, "http://h/x", page(k)) for k in range(6)] + [(10, None, None), (11, "http://g/", ""), (12, "http://g/", "plain < text")]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{k: f"Title {k}\nA <b> & c{k}\nlast bold" for k in range(6)}, 10: "", 11: "", 12: "plain < text"}


def test_names_that_contain_a_listed_word_keep_their_text(spark):
    article = ("<article><h2 id='search-methods'>Methods {k}</h2><section id='related-work'><p>Others found {k}.</p></section>"
               "<div class='share-buttons'><a href=x>Share</a></div></article>")
    bodies = {"a": f"<div class='content has-sidebar'>{article}</div>", "b": f"<div class='sidebar'>{article}</div>",
              "c": "<div class='no-sidebar'><p>Methods {k}</p><p>Others found {k}.</p></div>"}
    rows = [(k, f"http://{site}/", f"<body>{body.format(k=k)}</body>") for site, body in bodies.items() for k in range(6)]
    rows += [(k, "http://d/", f"<body><article><p>Text {k}</p>{'<section id=notice><p>Seen once</p></section>' * (k == 3)}"
              "</article></body>") for k in range(6)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {(r.url, r.page_id): r.main_text for r in got} == {
        **{(f"http://{site}/", k): f"Methods {k}\nOthers found {k}." for site in bodies for k in range(6)},
        **{("http://d/", k): f"Text {k}" + "\nSeen once" * (k == 3) for k in range(6)}}


def test_text_that_one_page_or_its_copies_hold_is_no_template(spark):
    pages = [f"<body><div>Site</div><p>Text {k}</p>{'<blockquote>Only here</blockquote>' * (k == 3)}</body>" for k in range(6)]
    rows = [("http://a/", k, page) for k, page in enumerate(pages)] + [("http://b/", k, pages[3]) for k in range(6)]
    got = extract_text(spark.createDataFrame(rows, "url string, page_id int, html string")).collect()
    assert {(r.url, r.page_id): r.main_text for r in got} == {
        **{("http://a/", k): f"Text {k}" + "\nOnly here" * (k == 3) for k in range(6)},
        **{("http://b/", k): "Site\nText 3\nOnly here" for k in range(6)}}


@pytest.mark.parametrize("text", ["One two\vthree  FOUR É\u00a0x five", "a b c " * 9, "Only two", "ÀB", " \t", None, prose(90)])
def test_fingerprint_is_the_majority_of_each_bit(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[\x20\x09-\x0D]+", lowered) if w]
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    assert fingerprint(text, 3) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, empty_docs):
    assert near_duplicates(empty_docs).collect() == []
    texts = [prose(200, 13 * (k % 20)) + (" extra" if k > 40 else "") for k in range(60)] + [None, "", " ", "one", "ONE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    marks = [fingerprint(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[j] for j in range(len(marks)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(marks))]
    assert {r.id: r.component for r in near_duplicates(docs).collect()} == dict(enumerate(root))


def test_conversations_from_quotations(spark):
    first, second = "Shall we meet at the old bridge?\nBring the map, please.", "Yes, at noon would suit me well."
    rows = [(1, first), (2, f"{second}\nAnn wrote:\n> {first.splitlines()[0]}\n> {first.splitlines()[1]}"),
            (3, f"Fine.\n> {second}\n>> Shall we  meet at the OLD bridge?"), (4, "Unrelated note."), (5, None),
            (6, "I have it.\n> Bring the map, please."), (7, "Lost.\n> a message that nobody has sent")]
    got = build_conversations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.parent_id, r.depth) for r in got} == {
        (1, 1, None, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, None, 0), (5, 5, None, 0), (6, 1, 1, 1), (7, 7, None, 0)}
    assert {r.message_id: r.text for r in got}[2] == second


def test_deeper_quotations_tell_writers_of_the_same_text_apart(spark):
    thanks = "Thank you very much for your answer."
    rows = [(1, "Where shall we put the new garden shed?"), (2, f"{thanks}\n> Where shall we put the new garden shed?"),
            (3, "How long does the bread stay in the oven?"), (4, f"{thanks}\n> How long does the bread stay in the oven?"),
            (5, f"One more thing.\n> {thanks}\n>> How long does the bread stay in the oven?"), (6, f"Gladly.\n> {thanks}"),
            (7, f"{thanks}\n> One more thing.\n>> {thanks}\n>>> How long does the bread stay in the oven?"),
            (8, f"Bye.\n> {thanks}\n>> One more thing.\n>>> {thanks}\n>>>> How long does the bread stay in the oven?")]
    got = build_conversations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in got} == {
        1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2), 7: (3, 5), 8: (3, 7)}


def test_quotations_without_marks(spark):
    """Below a divider, with new line breaks, or repeated in other case; footers are no quotations.  Made up for the test."""
    footer = "\n\nPlease delete this note if it reached you by mistake."
    long = "The blue boat leaves the harbour early on Monday. Nobody has checked its engine since last spring."
    rows = [(1, long + footer), (2, "Then somebody has to look at it." + footer + f"\n-----Original message-----\n{long}"),
            (3, "So be it.\n> The blue boat leaves the harbour early\n> on Monday. Nobody has checked its\n> engine since last spring." + footer),
            (4, "Well then. the blue boat  LEAVES the harbour early on monday. I will be there." + footer)]
    rows += [(k, f"Unrelated note number {k} about something." + footer) for k in range(5, 15)]
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert {k: r.parent_id for k, r in got.items()} == {1: None, 2: 1, 3: 1, 4: 1, **dict.fromkeys(range(5, 15))}
    assert got[2].text == "Then somebody has to look at it." + footer
    assert got[4].text.split() == ("Well then. I will be there." + footer).split()


def test_mail_threads_are_found_again(spark):
    """Links stay within threads, and most messages that quote something are linked."""
    truth = {r.message_id: r for r in spark.read.parquet(folder("sf0.1") + "/site_messages.parquet").collect()}
    got = mail_conversations(spark, folder("sf0.1")).collect()
    assert sorted(r.message_id for r in got) == sorted(truth)
    linked = [r for r in got if r.parent_id is not None]
    right = sum(truth[r.message_id].thread_id == truth[r.parent_id].thread_id for r in linked)
    marked = [r for r in got if "\n> " in "\n" + (truth[r.message_id].text or "")]
    assert right >= 0.99 * len(linked)
    assert sum(r.parent_id is not None for r in marked) >= 0.95 * len(marked)


def test_plan_uses_every_piece_once():
    histogram = {k: 1 + k * k % 40 for k in range(1, 129)}
    used = dict.fromkeys(histogram, 0)
    plan = plan_sequences(histogram, 128)
    for times, pieces in plan:
        assert sum(length * n for length, n in pieces) <= 128
        for length, n in pieces:
            used[length] += times * n
    assert used == histogram
    # The fractional answer is the least possible; rounding may add little.
    _, x = solve_patterns(np.arange(1, 128), np.array([histogram[k] for k in range(1, 128)], float), 128)
    assert sum(t for t, _ in plan) <= 1.01 * (x.sum() + histogram[128])
    assert plan_sequences({}, 128) == []


def test_packing_keeps_every_token(spark, empty_docs):
    tokenizers = os.environ["TOKENIZER_DIR"]
    vocabulary = os.path.join(tokenizers, VOCABULARY)
    assert pack_documents(empty_docs, vocabulary).collect() == []
    texts = [prose(30 * k, k) for k in range(60)] + [None, "", "  \n\n don't été 123", "a" * 3000]
    texts += ["one <|endoftext|> two<|endoftext|><|endoftext", "<|endoftext|>"]  # made up for the test
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), vocabulary).collect()
    own = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids, at = [*own.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted((p for p in pieces if p.id == k), key=lambda p: p.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length])
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
