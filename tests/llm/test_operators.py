"""Corpus operators against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

random.seed(5)
VOCABULARY = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "oth", "ué")]
ODD = [None, "", " \n ", "a <|endoftext|> b<|endoftext|>\nc", "one", "One\ttwo", "日本 語", "a\x00b", "x" * 30_000]


def prose(n: int) -> str:
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(n) for n in (30, 60, 200, 700)]
    near = [" ".join("changed" if i == 10 else w for i, w in enumerate(t.split())) for t in base]
    return base + near + base[:2] + [prose(40) for _ in range(20)] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that clashes with the operators' own.
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_WORDS int").repartition(3)


def test_near_copies_match_all_pairs(docs, texts):
    from tabsight.llm.ngram_join import link_documents
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_benchmark_words_match_a_plain_search(spark, docs, texts):
    from tabsight.llm.decontaminate import find_passages
    items = [(1, " ".join(texts[2].split()[20:50])), (2, "one"), (3, None), (None, prose(20)), (10, texts[0])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.select("doc_id", "passages.*").collect():
        words, hit, names = split(texts[row.doc_id]), set(), set()
        for item_id, text in items:
            item = split(text)
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(item_id))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names - {"None"}))


def test_shards_are_even_and_slots_lead_back(spark, docs):
    from tabsight.llm.ordering import number_rows
    from tabsight.llm.shards import assign_shards, row_at
    rows = assign_shards(docs.select("doc_id"), ["doc_id"], 5).collect()
    n = len(rows)
    assert sorted(r.slot * 5 + r.shard for r in rows) == list(range(n))
    back = row_at(spark.createDataFrame([(r.doc_id, r.shard, r.slot) for r in rows],
                                        "doc_id long, shard int, slot long"), n, 5).collect()
    assert all(r.row_number == r.doc_id for r in back)
    assert number_rows(docs.select("doc_id").limit(0), ["doc_id"])[1] == 0


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    from tabsight.llm.token_files import read_token_files, token_starts, write_token_files
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, str(tmp_path / "t"), file)
    plain, start = Tokenizer.from_file(file), 0
    for row in token_starts(read_token_files(spark, str(tmp_path / "t"))).orderBy("doc_id").collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.tokens) == (start, ids)
        start += len(ids)


def test_main_text_leaves_out_what_surrounds_it():
    from tabsight.llm.main_text import page_text
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='cookie notice'>We use cookies, and more, and more.</div><div id=main>"
            "<h1>Head &amp; line</h1><p>First  <b>words</b>,\n with commas, and length." + " More text." * 9 +
            "<p>Second, unclosed<script>var a='<p>';</script></div><div class=comments><p>A comment, long, "
            "with, many, commas.</p></div><footer>End</footer>")
    assert page_text(page) == ("Head & line\nFirst words, with commas, and length." + " More text." * 9
                               + "\nSecond, unclosed")
    assert [page_text(x) for x in (None, "", "<p", "<nav>x</nav>")] == [""] * 4


def test_main_text_is_not_lost_for_names():
    from tabsight.llm.main_text import page_text
    text = "A long text, with commas, and words." + " More text." * 9
    comment = "<article class=comment><p>A comment, with, many, commas.</p></article>"
    for page in (f"<article class='post category-social tag-search'><p>{text}</p></article>",
                 f"<div class='content no-sidebar'><p>{text}</p></div>",
                 f"<article class='post search'><p>{text}</p></article>",
                 f"<div class='widget'><main id=content><p>{text}</p></main></div>",
                 f"<main><div class=widget><article><p>{text}</p></article></div></main>",
                 f"<main><p>{text}</p><div id=comments class=comments-area>{comment * 3}</div></main>",
                 f"<article><p>{text}</p>{comment}</article>",
                 f"<div><p>{text}</p><div class='cookie-notice'><p>{text}</p></div></div>"):
        assert page_text(f"<body><div class=menu><p>Menu</p></div>{page}</body>") == text, page


def test_quality_votes_drop_junk_and_keep_prose(spark, texts):
    from tabsight.llm.quality_votes import keep_good
    rows = [(i, "P" + prose(80) + ".") for i in range(40)]
    junk = [(100 + i, " ".join(w + "###" for w in prose(80).split())) for i in range(6)]
    df = spark.createDataFrame(rows + junk + [(200 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_good(df).collect()) == list(range(40))
    assert keep_good(df.limit(0)).count() == 0


def test_repeated_lines_keep_the_first(spark):
    from tabsight.llm.fuzzy_lines import repeated_lines
    line = prose(30)
    df = spark.createDataFrame([(1, f"{line}\n{prose(20)}"), (2, f"{prose(20)}\n{line}x"), (3, None), (4, line)],
                               "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.repeated) for r in repeated_lines(df).collect()}
    assert got == {1: (2, []), 2: (2, [1]), 3: (0, []), 4: (1, [0])}


def test_repeated_lines_are_found_among_variants_of_a_template(spark):
    from tabsight.llm.fuzzy_lines import repeated_lines
    letters = lambda n: "".join(random.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template = letters(400)
    lines = [template + letters(55) for _ in range(200)]    # similarity 0.78
    twins = [line[:-12] + letters(12) for line in lines]    # similarity 0.95
    df = spark.createDataFrame(list(enumerate(lines + twins)), "doc_id long, text string")
    got = {r.doc_id for r in repeated_lines(df).collect() if r.repeated}
    assert got == set(range(200, 400))


def test_surrogates_are_consistent_and_distinct(spark):
    from tabsight.llm.surrogates import replace_personal_data
    # Invented addresses and numbers.
    df = spark.createDataFrame([(1, "Write to ann.b@host.example, Mrs Anna Bell, +1 (555) 555-1234."),
                                (2, "ann.b@host.example and 10.1.2.3, 10.1.2.4"), (3, None), (4, "nothing")],
                               "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_personal_data(df, "key").collect()}
    assert [rows[i].n_entities for i in (1, 2, 3, 4)] == [3, 3, 0, 0]
    mail = re.search(r"\S+@\S+org", rows[1].text)[0]
    assert rows[2].text.startswith(mail) and "host.example" not in rows[1].text
    assert re.search(r"Mrs [A-Z]\w+ [A-Z]\w+, \+1 \(\d{3}\) \d{3}-\d{4}\.$", rows[1].text)
    first, second = re.findall(r"\d+\.\d+\.\d+\.\d+", rows[2].text)
    assert first != second and rows[3].text is None and rows[4].text == "nothing"


def test_every_entity_finds_a_free_surrogate(spark, monkeypatch):
    from tabsight.llm import surrogates
    monkeypatch.setitem(surrogates._SYLLABLES, "latin", ["bar", "den"])
    # Invented passwords and names; there are more names than short surnames.
    secrets = ["********", "парольпароль", "密码密码密码密码"]
    names = [f"Mr {a}{b}" for a in "BCDFGH" for b in ("ax", "ex", "ix", "ox")]
    df = spark.createDataFrame(list(enumerate([f"password: {s}" for s in secrets] + names)), "doc_id long, text string")
    texts = [r.text for r in surrogates.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    assert len(set(texts)) == len(texts) and not set(texts) & set(names)
    for secret, text in zip(secrets, texts):
        assert re.fullmatch(rf"password: \S{{{len(secret)}}}", text) and secret not in text


def test_surrogates_cover_usual_forms_and_later_mentions(spark):
    from tabsight.llm.surrogates import replace_personal_data
    # Invented numbers, passwords and names.
    forms = ["(555) 555-1234", "555-555-1234", "030 1234567", "01 23 45 67 89", "Password: hunter2hunter2",
             "API_KEY=abcd1234efgh", "3700 000000 00002", "370000000000002"]
    kept = ["on 01-02-2024", "from 10:30 to 11:45", "1 234 567 items", "Anna Bell sings"]
    story = "Mrs Anna Bell came. Anna Bell sat; Bell left. Bella stayed with Mr Bellman, and Bellman slept."
    df = spark.createDataFrame(list(enumerate([f"See {x}, now" for x in forms] + kept + [story])),
                               "doc_id long, text string")
    rows = replace_personal_data(df, "key").orderBy("doc_id").collect()
    for form, row in zip(forms, rows):
        assert row.n_entities == 1 and form.split(":")[-1].split("=")[-1].strip() not in row.text, row
    assert [r.text for r in rows[len(forms):-1]] == kept
    found = re.fullmatch(r"Mrs (\w+) (\w+) came\. (\w+) (\w+) sat; (\w+) left\. "
                         r"Bella stayed with Mr (\w+), and (\w+) slept\.", rows[-1].text)
    first, last, again, surname, alone, other, later = found.groups()
    assert (first, last, last, other) == (again, surname, alone, later)
    assert rows[-1].n_entities == 5 and not {"Anna", "Bell", "Bellman"} & set(found.groups())
