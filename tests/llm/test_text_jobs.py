import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10

import duckdb
import numpy as np
import pytest
import tiktoken

from kgspark.llm import byte_bpe, decontaminate, html_text, language_id, language_model
from kgspark.llm import pseudonyms, token_counts, toxicity


@pytest.fixture(scope="module")
def encoding():
    encoding = token_counts._encoding(byte_bpe.read_rank_file(), byte_bpe.SPLIT_PATTERN)
    assert isinstance(encoding, tiktoken.Encoding)
    return encoding


def test_encoding_equals_tiktoken_and_decodes(encoding, docs_of):
    texts = ["", None, "It's  a\n\n test ", "ñandú été 漢字 🙂 ½²", "ab" * 5000, " \t\r\n", "<|endoftext|>"]
    rows = byte_bpe.encode_documents(docs_of(list(enumerate(texts))), byte_bpe.read_rank_file()).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == encoding.encode_ordinary(text)
        packed = b"".join(token.to_bytes(4, "little") for token in row.tokens)
        assert row.ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_languages_of_held_out_documents(spark, medium_dir):
    rows = language_id.document_languages(spark, medium_dir).where("held_out").collect()
    lang = dict(duckdb.sql(f"SELECT doc_id, lang FROM '{medium_dir}/documents.parquet'").fetchall())
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) > 0.97 * len(rows)


def test_texts_without_letters_have_no_language(docs_of):
    docs = docs_of([(1, None), (2, ""), (3, "12 ½ !!"), (4, "words of a text"), (6, "more words")])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["und"] * 3
    assert found[4] == "en"
    assert language_id.identify_languages(docs.where("false")).isEmpty()


# made-up questions for the test
QUESTION = "Tom has 3 red apples in a box. Each day Tom eats 3 of them with Ann at noon near the old mill."
OTHER = "Bob has 7 red apples in a box. Each day Bob eats 7 of them with Eve at noon near the old mill."
MIXED = "Bob has 7 red apples in a box. Each day Jim eats 9 of them with Bob at noon near the old mill."


def test_reworded_questions_leak_only_with_consistent_values(spark, docs_of):
    docs = docs_of(
        [(1, f"Before it. {QUESTION} After it."), (2, f"So we read {OTHER}"), (3, QUESTION.upper()),
         (4, MIXED), (5, "Tom has 3 red apples and a dog."), (6, None), (7, "")]
    )
    items = spark.createDataFrame([(9, QUESTION), (8, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {
        (1, 9), (2, 9), (3, 9)
    }
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {4, 5, 6, 7}
    assert decontaminate.find_leaks(docs, items.where("false")).isEmpty()


def test_changed_names_at_the_beginning_of_sentences():
    # made-up questions for the test
    question = "Tom has 12 apples. Tom gives 5 to Ann. How many apples does Tom have left?"
    finder = decontaminate.LeakFinder((question, "What is the capital of France?"), 5, 0.8)
    assert finder.find(f"Read this. {question.replace('Tom', 'Sara')} Then go on.") == [(0, 1.0)]
    assert finder.find("Sara has 12 apples. Bill gives 5 to Ann. How many apples does Jim have left?") == []
    assert finder.find("Madrid is the capital of Spain.") == []


@pytest.mark.parametrize(
    ("item", "clean", "leaking"),
    [("42", "There were 7 dogs.", "It is 42 again"), ("Paris", "We met John there.", "all of paris now"),
     ("What is 3 + 4?", "What is 5 + 6?", "So what is 3 + 4?")],
)
def test_short_items_are_searched_by_their_words(item, clean, leaking):
    finder = decontaminate.LeakFinder((item,), 5, 0.8)
    assert finder.find(clean) == []
    assert finder.find(leaking) == [(0, 1.0)]


def test_unlabelled_corpora_keep_texts_with_letters(docs_of):
    docs = docs_of([(k, "plain English text") for k in range(9)] + [(10, "12"), (11, None), (12, "漢字")], lang=None)
    assert language_id.drop_undetermined(docs).count() == 10
    labelled = docs_of([(k, "plain English text") for k in range(9)], lang="en").unionByName(docs)
    kept = language_id.drop_undetermined(labelled)
    assert kept.columns == docs.columns and {r.lang for r in kept.collect()} == {"en"}


def test_token_totals_are_additive_and_idempotent(spark, tmp_path):
    def changes(*rows):
        return spark.createDataFrame(
            rows, "source string, lang string, tokenizer string, sign int, n_tokens long"
        )

    folder = str(tmp_path / "totals")
    assert token_counts.totals(spark, folder).isEmpty()
    first = changes(("a", "en", "t", 1, 10), ("a", "en", "t", 1, 5), (None, "fr", "t", 1, 7))
    assert token_counts.commit_batch(first, folder, "1")
    assert not token_counts.commit_batch(first, folder, "1")
    later = changes(("a", "en", "t", -1, 10), ("a", "en", "t", 1, 12), (None, "fr", "t", -1, 7))
    token_counts.commit_batch(later, folder, "2")
    # an attempt that stopped before its commit record is never read
    token_counts.batch_delta(first).write.parquet(f"{folder}/deltas/attempt=a-stopped")
    assert [tuple(r) for r in token_counts.totals(spark, folder).collect()] == [("a", "en", "t", 2, 17)]


def test_pseudonyms_keep_format_and_links(docs_of):
    key = b"k" * 32
    assert sorted(pseudonyms.permute(k, 997, key, "t") for k in range(997)) == list(range(997))
    # made-up personal data
    text = "Pay 4539 1488 0343 6467 by 2024-03-31, call +1 (917) 555-7713 or jo.07@mail.example.com, 10.0.0.7."
    docs = docs_of([(1, text), (2, f"{text} 4539148803436467"), (3, "4539148803436468 300.1.1.1"), (4, None)])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise_documents(docs, key).collect()}
    new = rows[1].text
    assert rows[1].n_replaced == 5
    assert rows[2].text.startswith(new)
    card = new.split("Pay ")[1][:19]
    assert rows[2].text.endswith(card.replace(" ", ""))
    assert pseudonyms.luhn_digit(card.replace(" ", "")[:-1]) == card[-1]
    assert not any(old in new for old in ("0343", "2024-03-31", "7713", "jo.07", "10.0.0.7"))
    assert rows[3].text == "4539148803436468 300.1.1.1"
    assert rows[4].text is None


@pytest.mark.parametrize(
    ("value", "form"),
    [  # made-up personal data
        ("12/31/1980", r"\d\d/\d\d/\d{4}"), ("1/2/1980", r"\d\d?/\d\d?/\d{4}"), ("917-555-7713", r"\d{3}-\d{3}-\d{4}"),
        ("(917) 555-7713", r"\(\d{3}\) \d{3}-\d{4}"), ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
        ("GB82WEST12345698765432", r"GB\d\d[A-Z]{4}\d{14}"), ("2024-3-1", r"\d{4}-\d\d?-\d\d?"),
    ],
)
def test_more_forms_of_personal_values(value, form):
    new, kinds = pseudonyms.pseudonymise(f"It is {value}, again {value}.", b"k" * 32)
    first, second = new.removeprefix("It is ").removesuffix(".").split(", again ")
    assert first == second != value and re.fullmatch(form, first) and len(kinds) == 2


def test_invalid_values_stay_and_phones_are_linked(docs_of):
    text = "31/31/1980 0/2/1980 117-555-7713 DE88 3704 0044 0532 0130 00 1.2.3 v1.2.2000.1"
    assert pseudonyms.pseudonymise(text, b"k" * 32) == (text, [])
    new, _ = pseudonyms.pseudonymise("+1 917 555 7713 917 555 7713", b"k" * 32)
    assert new[3:15] == new[16:]
    docs = docs_of([(1, text), (1, text)])
    assert pseudonyms.pseudonymise_documents(docs, b"k" * 32).distinct().count() == 1
    assert pseudonyms.pseudonymise_documents(docs.where("false"), b"k" * 32).isEmpty()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
<div class="post"><h1>Head &amp; line</h1><div class="body"><p>One two <a href="x">three</a> four, and many
more words in this long paragraph.<p>Second&nbsp;para<b>graph</b>, long enough to count here as well.
<ul><li>item one<li>item two</ul></div></div><div class="sidebar"><a href="1">link</a></div>
<script>var t = "</p>";</script><div class="comments"><p>Nice post, said a reader at length.</p></div>
<footer>(c)</footer>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Head & line One two three four, and many more words in this long paragraph. Second paragraph, "
        "long enough to count here as well. item one item two"
    )
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


TEXT = "<p>" + "Long words of the article stand here and go on for a while. " * 4 + "</p>"


def test_names_do_not_cut_the_article():
    words = html_text.main_text(f"<article>{TEXT}</article>")
    side = '<div class="sidebar"><p>Beside it</p></div>'
    layout = f'<div><div><div class="content has-sidebar"><h1>Head</h1>{TEXT}{side}</div></div></div>'
    assert html_text.main_text(f"{layout}<div><p>Rest</p></div>") == f"Head {words}"
    header = '<header class="entry-header"><h1>Head</h1></header>'
    assert html_text.main_text(f"<article>{header}{TEXT}</article>") == f"Head {words}"
    replies = f'<div class="comments">{TEXT * 5}</div>'
    assert html_text.main_text(f'<div class="post"><h1>Head</h1>{TEXT}</div>{replies}') == f"Head {words}"


@pytest.mark.parametrize("name", ["comments", "user-comments", "reader-comments", "post-comments", "article-comments"])
def test_reader_comments_are_cut_whatever_their_share(name):
    words = html_text.main_text(f"<article>{TEXT}</article>")
    remarks = f'<div class="{name}"><article class="comment">{TEXT * 3}</article>{TEXT * 3}</div>'
    assert html_text.main_text(f"<article><h1>Head</h1>{TEXT}{remarks}</article>") == f"Head {words}"
    assert html_text.main_text(f"<main><article>{TEXT}</article>{remarks}</main>") == words
    wrapper = f'<div class="{name}-open"><article>{TEXT}</article></div>'
    assert html_text.main_text(wrapper) == words
    assert html_text.main_text(f'<div class="has-comments">{TEXT}</div>') == words


def test_parts_beside_an_article_element():
    words = html_text.main_text(f"<article>{TEXT}</article>")
    first, second = f"<article>{TEXT * 3}</article>", f"<article>{TEXT * 2}</article>"
    links = '<div><a href="1">One</a> <a href="2">Two</a></div>'
    page = f"<main><h1>Head</h1>{first}{second}{links}</main>"
    assert html_text.main_text(page) == " ".join(["Head", *[words] * 5])
    assert html_text.main_text(f"<div><h1>Head</h1>{first}</div>{links}") == " ".join(["Head", *[words] * 3])


def test_toxicity_on_held_out_documents(spark, medium_dir):
    root = os.path.join(os.path.dirname(medium_dir), "sf0.1")
    rows = toxicity.toxic_documents(spark, root).where("held_out").collect()
    labels = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{root}/labels.parquet'").fetchall())
    scores = [(r.score, labels[r.doc_id]) for r in rows if r.doc_id in labels]
    pairs = [(t, c) for t, a in scores if a for c, b in scores if not b]
    assert sum((t > c) + (t == c) / 2 for t, c in pairs) > 0.9 * len(pairs)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_model_beats_independent_words(spark, small_dir):
    rows = language_model.score_documents(spark, small_dir).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_counts(docs_of):
    docs = docs_of([(1, "a b A"), (2, None), (3, "b")])
    rows = {r.doc_id: r for r in language_model.score_texts(docs, frequent_words=2).collect()}
    assert {r.train_tokens for r in rows.values()} == {7}
    assert (rows[1].n_tokens, rows[1].n_known, rows[2].n_tokens) == (4, 4, 1)


def test_base_scores_equal_brute_force(spark, small_dir):
    docs = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{small_dir}/documents.parquet'").fetchall()
    texts = {doc_id: language_model.tokens(text) for doc_id, text in docs}
    trained = Counter(t for k, own in texts.items() if zlib.crc32(str(k).encode()) % 10 for t in own)
    norm = trained.total() + 0.1 * (len(trained) + 1)
    for row in language_model.score_documents(spark, small_dir).collect():
        own = texts[row.doc_id]
        expected = sum(log10((trained[t] + 0.1) / norm) for t in own)
        assert row.base_score == pytest.approx(expected)
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in trained for t in own))


def test_weights_grow_with_the_corpus_and_frequent_words_have_their_own():
    sizes = [language_model.slots_for(n) for n in (10, 10**6, 10**8, 10**10)]
    assert sizes == sorted(sizes) and sizes[-1] > 4 * sizes[-2] > 16 * sizes[0]
    words = [b"word%d" % k for k in range(sizes[-1] // 8)]
    coder = language_model.WordClasses([language_model.END], [], words)
    text = b" ".join(words).decode()
    ((_, _, slots, _, _),) = language_model._chunks([text], coder, sizes[-1])
    assert len(np.unique(slots[:3, 3:])) == 3 * (len(words) - 2)
    assert slots[:4].max() < slots[4].min() == sizes[-1]


def test_slots_are_ordered_by_both_halves():
    slots = np.random.default_rng(1).integers(0, 1 << 18, 5000).astype(np.uint32)
    assert (language_model._slot_order(slots) == np.argsort(slots, kind="stable")).all()
