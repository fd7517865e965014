"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

import itertools
import json
import os
import random
import re
from collections import Counter

import pytest

from sensecov.llm.bpe import TOKENIZER_FILE, WordTokenizer, encode_documents
from sensecov.llm.components import components
from sensecov.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from sensecov.llm.line_dedup import delete_repeated_runs, repeated_runs
from sensecov.llm.main_text import main_texts
from sensecov.llm.mixing import copy_counts, mix_sources
from sensecov.llm.paragraph_dedup import repeated_paragraphs
from sensecov.llm.preferences import format_preferences
from sensecov.llm.quality import judge_documents, keep_good_documents
from sensecov.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from sensecov.llm.surrogates import replace_personal_data

# Extra columns bear names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, id string, row string, node long, kept boolean"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = words(1, 30000)
    texts = [None, "", " \n\t", "one", "one two", "one", words(2, 60), words(2, 60), words(2, 59) + " x", long, long + " end", "the " * 50, words(3, 30) + "\n" + words(4, 30)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, "x", None, i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs):
    rows = docs.select("doc_id", "text").collect()
    found = mark_exact_copies(docs).collect()
    assert len(found) == len(rows)
    same = {r.doc_id: [o.doc_id for o in rows if (o.text or "") == (r.text or "")] for r in rows}
    for r in found:
        assert (r.keep_id, r.group_size, r.kept) == (max(same[r.doc_id]), len(same[r.doc_id]), r.doc_id == max(same[r.doc_id]))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({r.text or "" for r in rows})


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    marks = {r.doc_id: fingerprint(r.text) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{marks[i]:016x}", group[i]) for i in marks}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(group.values())


def test_near_duplicates_of_a_repeated_id(spark):
    rows = [(3, words(20, 40)), (5, words(20, 40)), (5, words(21, 40))]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [rows[0], rows[2]]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, *((7, i) for i in range(8, 60)), (5, 5), (60, 7), (3, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 61)}}


def test_mix_shares_words(docs, spark):
    counts = copy_counts(docs).collect()
    sizes = sum(len((r.text or "").split()) for r in docs.collect())
    assert sum(r["size"] for r in counts) == sizes
    targets = {(r.source_size, r.target) for r in counts}
    assert all(target <= 3 * size + 1e-6 for size, target in targets)
    assert sum(t for _, t in targets) == pytest.approx(sizes)
    assert mix_sources(docs).count() == sum(r.copies for r in counts)
    even = spark.createDataFrame([(i, "a b c", "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    taken = Counter()
    for r in copy_counts(even, weights=(3, 1)).collect():
        taken["ab"[r.doc_id % 2]] += r.taken
    assert taken["a"] == pytest.approx(9000, rel=0.05) and taken["b"] == pytest.approx(3000, rel=0.1)


def test_quality_counts(docs):
    def repeated(ws):
        starts = [i for i in range(len(ws) - 7) if sum(ws[i : i + 8] == ws[j : j + 8] for j in range(len(ws) - 7)) > 1]
        return len({i + k for i in starts for k in range(8)})

    small = docs.where("doc_id not in (9, 10)")
    texts = {r.doc_id: r.text or "" for r in small.collect()}
    found = judge_documents(small).collect()
    for r in found:
        ws = texts[r.doc_id].split()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(ws), sum(map(len, ws)), repeated(ws))
        assert r.base_failed == (len(ws) < 20 or 100 * repeated(ws) > 30 * len(ws))
    assert Counter(r.doc_id for r in keep_good_documents(small).collect()) == Counter(r.doc_id for r in found if r.kept)


def test_quality_despite_copies_of_junk(spark):
    draw = random.Random(6)
    prose = [" ".join(draw.choices("the of and to a in is it house river walked slowly morning letter".split(), k=80)) for _ in range(40)]
    table = " ".join(f"#{draw.randint(0, 10**6)}|{draw.randint(0, 99)}%" for _ in range(80))
    rows = [*((i, text, "en") for i, text in enumerate(prose)), *((100 + i, table, "en") for i in range(60)), *((200 + i, "$$ 17 " * 40, "en") for i in range(60))]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in kept} == set(range(40))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = WordTokenizer(json.load(file))
    draw = random.Random(5)
    texts = ["".join(draw.choices("aabcdehilnorstt's !?.1é🙂ñΣ\x1c", k=draw.randint(1, 25))) for _ in range(3000)]
    for text in [*texts, "<|endoftext|>x <|ENDOFTEXT|>", "a" * 40]:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids
    every = [f"a{chr(c)}a1" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    lines = [" ".join(every[i : i + 500]) for i in range(0, len(every), 500)]
    for line, found in zip(lines, library.encode_batch(lines, add_special_tokens=False)):
        assert own.encode(line) == found.ids
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_documents(docs).collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_main_text(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
    <article><h1>One&amp;two</h1><p>A  <b>b<br>c<p>d</p><div class="comments"><p>Me too</p></div></article><footer>f</footer>"""
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "x", ""), *((10 + i, "http://h/x", f"<div>Same</div><p>new {i}</p>") for i in range(12))]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "One&two\n\nA b c\n\nd" and found[2] == found[3] == ""
    assert all(found[10 + i] == f"new {i}" for i in range(12))


def texts_of(spark, pages):
    rows = [(i, "http://h/x", html) for i, html in enumerate(pages)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [found[i] for i in range(len(rows))]


def test_main_text_with_a_common_ending(spark):
    found = texts_of(spark, [f"<article><p>new {i}</p><p>Read more on our site</p></article>" for i in range(12)])
    assert all(text.startswith(f"new {i}") for i, text in enumerate(found))


def test_main_text_among_copies(spark):
    texts = ["same"] * 80 + [f"new {i}" for i in range(20)]
    assert texts_of(spark, [f"<div>Top</div><article><p>{text}</p></article>" for text in texts]) == texts


def test_main_text_of_loose_pages(spark):
    pages = [
        "<html><head><title>t</title><body><article><p>One</p></article>",
        "<head><meta charset=utf-8><p>Two</p>",
        '<div class="site has-sidebar"><article><p>Three</p></article><div class="sidebar">s</div></div>',
        '<main><h1>4</h1><div class="with-comments"><article>Four</article><div class="comments"><article class="comment">c</article></div></div></main>',
        '<div>The fifth text</div><div class="related"><article>Card</article></div>',
    ]
    assert texts_of(spark, pages) == ["One", "Two", "Three", "4\n\nFour", "The fifth text"]


def test_good_documents_keep_columns_of_any_name(spark):
    rows = [(1, words(1, 60), "a", "x"), (2, "short", "a", "y"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed_case string")
    assert [(r.doc_id, r.failed_case) for r in keep_good_documents(table).collect()] == [(1, "x")]


def test_line_runs(spark):
    """Deleted are exactly the lines of runs with 20 words or more that occur earlier."""
    draw = random.Random(8)
    kinds = [words(60 + i, n) for i, n in enumerate((1, 2, 3, 5, 8, 9, 12, 25))] + ["", " \t"]
    texts = {i: [draw.choice(kinds) for _ in range(draw.randint(0, 14))] for i in range(60)}
    rows = [(i, "\n".join(t), "x", 1) for i, t in texts.items()] + [(None, kinds[-3], "x", 1), (99, None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lines string, id int")

    seen, expected = set(), set()
    for i, lines in texts.items():
        full = [p for p, line in enumerate(lines) if line.split()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[p] for p in full[a : b + 1])
                if run in seen and len(" ".join(run).split()) >= 20:
                    expected |= {(i, p) for p in range(full[a], full[b + 1] if b + 1 < len(full) else full[b] + 1)}
            # Runs count as seen from their first line on, so a run may overlap its own repeat.
            seen |= {tuple(lines[p] for p in full[a : b + 1]) for b in range(a, len(full))}
    deleted = {(r.doc_id, line) for r in repeated_runs(table).collect() for line in r.lines}
    assert deleted == expected
    left = {r.doc_id: r.text for r in delete_repeated_runs(table).collect()}
    assert left.pop(99) is None and left.pop(None) == kinds[-3]
    assert left == {i: "\n".join(x for p, x in enumerate(t) if (i, p) not in deleted) for i, t in texts.items()}


def test_paragraphs(spark):
    base = words(11, 80)
    near = base.split()
    near[40] = "changed"
    rows = [(1, base), (2, "intro\n" + " ".join(near)), (3, words(12, 80)), (4, base), (5, None), (None, base)]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.first_id) for r in found} == {(2, 1, 1), (4, 0, 1)}


def test_paragraphs_of_short_lines(spark):
    lines = [words(30 + i, 12) for i in range(40)]
    near = [*lines[:20], lines[20][:-4] + "last", *lines[21:]]
    rows = [(1, "\n".join(lines)), (2, words(13, 40) + "\n" + "\n".join(near)), (3, lines[5])]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gone = {(r.doc_id, r.paragraph) for r in found}
    assert len(gone) == len(found) and {(2, i + 1) for i in range(40) if i != 20} <= gone <= {(2, i + 1) for i in range(40)}


def test_short_repeats_alone_stay(spark):
    note, lines = "All rights reserved.", [words(80 + i, 12) for i in range(3)]
    rows = [(1, "\n".join([words(71, 40), note, *lines])), (2, note + "\n" + words(72, 40)), (3, "\n\n".join([words(73, 40), *lines, note])), (4, note)]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph) for r in found} == {(3, 2), (3, 4), (3, 6), (3, 8)}


def test_passages_inside_other_paragraphs(spark):
    """A copied passage is found whole, though it lies within longer paragraphs and its lines break elsewhere."""
    passage = words(90, 60).split()
    rows = [
        (1, f"{words(91, 90)} {' '.join(passage)} {words(92, 70)}"),
        (2, f"{words(93, 30)}\n{words(94, 200)} {' '.join(passage[:35])}\n{' '.join(passage[35:])} {words(95, 150)}"),
        (3, words(96, 300)),
    ]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(2, 1, 35, 1, 0, 200), (2, 2, 25, 1, 0, 0)}


def test_preferences(spark):
    turns = [("user", "Hi"), ("assistant", "Yes"), ("user", "More"), ("assistant", None)]  # made-up chat turns
    rows = [(1, turns[:2], [turns[0], ("assistant", "No")]), (2, turns, turns), (3, None, turns[:1])]
    schema = "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    one, two, three = sorted(format_preferences(spark.createDataFrame(rows, schema)).collect())
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    span = one.chosen_spans[0]
    assert one.chosen[span.start : span.start + span.length] == "Yes<|im_end|>\n" and one.rejected.endswith("No<|im_end|>\n")
    assert (two.chosen, two.rejected, two.n_prompt_turns) == ("", "", 4)
    assert (three.prompt, three.chosen, three.rejected_spans) == ("", "", [])


def test_surrogates(spark):
    # Made-up personal data.
    rows = [(1, "Mail jo.x@mail.example.com or +1 (755) 555-3798"), (2, "jo.x@mail.example.com, 10.2.3.4; Mrs Maria"), (3, "clean 12"), (4, None)]
    found = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    mails = [re.search(r"\S+@[\w.]+\.com", found[i])[0] for i in (1, 2)]
    assert mails[0] == mails[1] != "jo.x@mail.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1]) and "555-3798" not in found[1]
    assert re.search(r"Mrs (?!Maria)[A-Z][a-z]{3}a", found[2]) and "10.2.3.4" not in found[2]
    assert found[3] == "clean 12" and found[4] is None


def test_surrogates_of_neighbours_and_capitals(spark):
    # Made-up personal data and a made-up secret.
    rows = [(1, "+1 (826) 555-4081 190.137.223.204"), (2, "key 0123456789ABCDEF0123456789ABCDEF")]
    one, two = sorted(replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect())
    assert one.n_entities == 2 and "137.223.204" not in one.text and "555-4081" not in one.text
    assert re.fullmatch("key [0-9A-F]{32}", two.text) and two.text != rows[1][1]


def test_surrogates_of_names(spark):
    # Made-up people. Each part of a name has one surrogate, in all documents and with or without a title.
    rows = [
        (1, "Mrs Maria Lopez met Herr Dr. Jörg Müller-Schmidt. Maria Lopez left; Schmidts Haus, Müller."),
        (2, "Mrs Lopez and Señora María de la Cruz; Ms Анна Петрова. London"),
        (3, "Maria stays where no title names her"),
        (4, " ".join(f"Mr {a}{b}" for a in "BCDFGHKLMNPRSTVZ" for b in "aeiou")),
    ]
    found = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    one = re.fullmatch(r"Mrs (\w+a) (\w+z) met Herr Dr\. (\w+g) (\w+r)-(\w+t)\. (\w+) (\w+) left; (\w+)s Haus, (\w+)\.", found[1]).groups()
    assert one[:2] == one[5:7] and (one[4], one[3]) == one[7:] and not {"Maria", "Lopez", "Jörg", "Müller", "Schmidt"} & set(one)
    assert found[2].startswith(f"Mrs {one[1]} and Señora ") and re.search(r" \w+a de la \w+z; Ms [А-Я][а-я]+а [А-Я][а-я]+а\. London$", found[2])
    assert "Cruz" not in found[2] and "Петрова" not in found[2] and found[3] == rows[2][1]
    # Eighty short names, more than the surrogates of their length: all differ, and none is another's real name.
    short, real = found[4].replace("Mr ", "").split(), rows[3][1].replace("Mr ", "").split()
    assert len(set(short)) == len(real) and not set(short) & set(real)


def test_surrogates_of_accounts_and_national_phones(spark):
    # Made-up bank accounts and phone numbers, and numbers that are neither.
    private = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "(826) 555-4081", "826-555-4081", "030 12345678", "0171-2345678"]
    plain = ["05-12-2024", "2024-12-05 10:11", "1000 2000", "007 12", "MC_0001", "3.1415926"]
    rows = list(enumerate(f"see {x}, then" for x in private + plain))
    found = [r.text for r in sorted(replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect())]
    for text, new in zip(private, found):
        shape = re.sub("[0-9]", "0", re.sub("(?<!^)[A-Z]", "A", text))
        assert re.sub("[0-9]", "0", re.sub("(?<!^)[A-Z]", "A", new[4:-6])) == shape and text[-4:] not in new
    assert found[len(private) :] == [text for _, text in rows[len(private) :]]


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies, near_duplicates, drop_near_duplicates, copy_counts, mix_sources, judge_documents, keep_good_documents, repeated_runs, repeated_paragraphs])
def test_empty_table(empty, operator):
    assert operator(empty).count() == 0


def test_empty_tables_of_other_columns(empty, spark):
    assert replace_personal_data(empty, "key").count() == 0
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    turns = "array<struct<role:string,text:string>>"
    assert format_preferences(spark.createDataFrame([], f"conv_id long, chosen {turns}, rejected {turns}")).count() == 0
