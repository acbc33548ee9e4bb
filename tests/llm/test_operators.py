"""Deduplication, decontamination, classifiers, chat and tokens on small made-up rows."""

import hashlib
import io
import random

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from encore.llm import piece_transducer
from encore.llm.compression import different_texts, fit
from encore.llm.content_sort import content_sort_dedup
from encore.llm.decontaminate import find_items, normalised, shingles
from encore.llm.labelled import area_under_curve
from encore.llm.passages import quality_scores
from encore.llm.piece_transducer import PieceTransducer, encode_texts, read_model
from encore.llm.preferences import format_preferences
from encore.llm.site_lines import drop_site_lines


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_equal_texts_keep_one_row(spark, keep, pick):
    texts = ["Aa b", "aA B", "aa b", "É", "é", "", None, "x" * 90 + "1", "x" * 90 + "2"] * 2
    groups = {}
    for doc, text in enumerate(texts):
        norm = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(norm, []).append(doc)
    wanted = {
        (doc, pick(docs), len(docs), doc == pick(docs), hashlib.sha256(norm.encode()).hexdigest())
        for norm, docs in groups.items()
        for doc in docs
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in content_sort_dedup(docs, keep=keep).collect()} == wanted
    assert content_sort_dedup(docs.where("false")).count() == 0


def test_lines_that_a_site_repeats_are_dropped(spark):
    rows = [(i, host, f"menu\nown {i}\n\nend") for i, host in enumerate(["a"] * 9 + ["b"] * 2 + [None] * 9)]
    rows += [(90, "a", None), (91, "b", "")]
    got = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[0] == "own 0\n" and got[19] == "own 19\n"
    assert got[9] == "menu\nown 9\n\nend" and got[90] is None and got[91] == "" and len(got) == len(rows)


def test_copies_of_a_page_keep_its_content(spark):
    rows = [(i, "a", f"menu\nown {i}") for i in range(20)]
    rows += [(i, "a", "menu\nstory\nits end" + "\n" * (i % 2)) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text.strip() for r in drop_site_lines(docs).collect()}
    assert got == {i: f"own {i}" if i < 20 else "story\nits end" for i in range(40)}


def test_contained_items_equal_comparing_every_pair(spark):
    rng = random.Random(6)
    words = lambda n: [f"W{rng.randrange(900)}," for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([3, 5, 12, 30, 60])] + [(7, None), (8, "")]
    texts = [None, "", "w1"]
    for _, item in items[:5]:
        for cut in (0, 2, 12):
            texts.append(" ".join(words(200) + item.lower().split()[cut:] + words(50)))
    rows = list(enumerate(texts))

    def inside(item, text):
        item, text = normalised((item or "").encode()), normalised((text or "").encode())
        size = min(5, len(item.split()))
        own = shingles(item, size) if size else set()
        return bool(own) and len(own & shingles(text, size)) >= 0.8 * len(own)

    wanted = {doc: [i for i, item in items if inside(item, text)] for doc, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (100, 8_000_000):
        found = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), block_chars=block)
        assert {r.doc_id: r.item_ids for r in found.collect()} == wanted


def test_held_out_quality_is_ranked_right(spark, sf001):
    found = quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = found.select("score", "quality").collect()
    assert area_under_curve(np.array([r[0] for r in rows]), np.array([r[1] for r in rows])) > 0.9


@pytest.mark.parametrize("header", ["", "Home News Sport Weather Travel Culture Science Contact Imprint Search\n"])
def test_unseen_toxic_texts_are_ranked_right(header):
    rng = random.Random(8)  # made-up words stand for insults
    plain = ["".join(rng.choices("aeioulnrst", k=7)) for _ in range(300)]
    insults = ["gorblax", "vimpfuz", "kwodjyb"]
    rows = []
    for i in range(1_600):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((header + " ".join(words), int(i % 4 == 0)))
    rng.shuffle(rows)
    model = fit(rows[:1_200])
    scores = model.scores([text.encode() for text, _ in rows[1_200:]] + [b""])
    assert area_under_curve(scores[:-1], np.array([y for _, y in rows[1_200:]])) > 0.9
    assert 0 <= scores[-1] < 0.7


def test_near_copies_count_as_one_text():
    rng = random.Random(3)
    bodies = [[f"w{rng.randrange(5_000)}" for _ in range(200)] for _ in range(5)]
    copies = [" ".join([*words[:at], "changed", *words[at + 1 :]]).encode() for at in range(0, 200, 20) for words in bodies]
    assert different_texts([*copies, b"", b" "]) == [*copies[:5], b""]


def test_pieces_equal_the_tokenizer_and_decode(spark):
    model = read_model()
    texts = ["", " ", "  a\t\n b ", "é①😀 x", "don't  stop!!!!", "a" * 40, "Über 3,5 km\r\n한국어 テスト"]
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = PieceTransducer(model)
    for text in texts:
        assert coder.encode(text).tolist() == known.encode(text)
    rows = encode_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), model).collect()
    assert all(r.decoded_equal and r.n_tokens == len(r.token_ids) for r in rows)


def test_words_share_the_work_for_their_common_beginning():
    coder, stem = PieceTransducer(read_model()), "unbelievableinternational"
    words = [stem + a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    coder.encode(stem)
    before = coder.agree.cache_info()
    coder.encode(" ".join(words))
    after = coder.agree.cache_info()
    assert after.hits + after.misses - before.hits - before.misses < 4 * len(words)


def test_pieces_stay_right_when_states_are_forgotten(monkeypatch):
    monkeypatch.setattr(piece_transducer, "STATES", 20)
    rng, model = random.Random(5), read_model()
    known, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    for size in [*range(60), 5_000]:
        text = "".join(rng.choices(["a", "aa", "tion", "e", "The", " ", "  ", "1", "--", ".", "²", "é", "😀", "한"], k=size))
        assert coder.encode(text).tolist() == known.encode(text)


@pytest.mark.parametrize("kind", ["unigram", "char", "bpe"])
def test_only_merge_based_vocabularies_are_accepted(kind):
    rng, model = random.Random(4), io.BytesIO()
    lines = [" ".join("".join(rng.choices("abcde", k=4)) for _ in range(9)) for _ in range(200)]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines),
        model_writer=model,
        model_type=kind,
        vocab_size=40,
        hard_vocab_limit=False,
        normalization_rule_name="identity",
        remove_extra_whitespaces=False,
        minloglevel=2,
    )
    if kind == "bpe":
        known = sentencepiece.SentencePieceProcessor(model_proto=model.getvalue())
        assert PieceTransducer(model.getvalue()).encode(lines[0]).tolist() == known.encode(lines[0])
    else:
        with pytest.raises(ValueError, match="merge-based"):
            PieceTransducer(model.getvalue())


def test_preferences_share_their_common_turns(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Name a colour"), ("assistant", "Blue"), ("assistant", "Seven")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, [ask], None)]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")
    got = {r.id: r for r in format_preferences(pairs).collect()}
    one = got[1]
    assert one.prompt_turns == 1 and "Name a colour" in one.prompt and "Blue" not in one.prompt
    assert [one.chosen_text[s.start : s.end] for s in one.chosen_spans] == ["Blue<|end|>\n"]
    assert [one.rejected_text[s.start : s.end] for s in one.rejected_spans] == ["Seven<|end|>\n"]
    assert got[2].prompt_turns == 2 and got[2].chosen_text == got[2].rejected_text == ""
    assert got[3].prompt_turns == 0 and got[3].rejected_text == ""


def test_pipeline_keeps_one_clean_document_of_a_group(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) > 100 and all(r.decoded_equal for r in rows)
