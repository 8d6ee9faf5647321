"""Text operators against plain Python on small tables with odd rows: nulls, repeats, clashing columns."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import cut_repeated_passages
from eventmart.llm import scoring
from eventmart.llm.contamination import find_contamination
from eventmart.llm.language import identify_language, learn_profiles
from eventmart.llm.near_copies import _remaining, group_near_copies
from eventmart.llm.passages import remove_repeated_passages
from eventmart.llm.pieces import PieceCodec, encode_documents
from eventmart.llm.repeats import maximal_repeats, remove_repeats
from eventmart.llm.scoring import score_documents
from eventmart.llm.toxicity import fit_toxicity, toxicity_score
from eventmart.session import checkpoint_root

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row_key string, bucket int"


def _words(seed, count):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, a shared passage, empty ones and missing ids."""
    shared, long = _words(1, 70), _words(2, 3000)
    near = long.split()
    near[7] = "changed"
    texts = [
        (1, _words(3, 40) + " " + shared), (2, shared + "\n" + _words(4, 30)), (3, long), (4, long), (5, " ".join(near)),
        (6, None), (7, ""), (8, " \t"), (9, "one"), (9, "one"), (9, "two words"), (None, _words(5, 60)), (10, "x " * 500),
    ]
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)


def _rows(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=repr)


def test_pieces_equal_the_library(spark, docs):
    with open(MODEL, "rb") as file:
        codec = PieceCodec(file.read())
    library, made = SentencePieceProcessor(model_file=MODEL), random.Random(1)
    for _ in range(3000):
        text = "".join(made.choices("aeinrst  \n\t▁é中🜁\0<>0x.", k=made.randint(0, 30)))
        ids = [1, *library.encode(text), 2]
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids)
    coded = encode_documents(docs, MODEL)
    assert _rows(coded, "doc_id", "decoded") == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=repr)


def test_passages_equal_a_walk_through_all_windows(docs):
    length, seen, expected = 50, set(), {}
    order = {(r.doc_id, r.text or "") for r in docs.collect()}
    for doc_id, text in sorted(order, key=lambda d: (d[0] is None, d[0] or 0)):
        words = text.split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        expected[doc_id, text] = sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    got = {(r.doc_id, r.text): (r.n_removed, r.kept) for r in remove_repeated_passages(docs, length).collect()}
    assert got == expected
    assert sum(removed for removed, _ in got.values()) > 3000


def test_repeats_equal_a_count_of_all_strings(docs):
    length, places = 100, {}
    order = {(r.doc_id, r.text or "") for r in docs.collect()}
    for document in order:
        for i in range(len(document[1]) - length + 1):
            places.setdefault(document[1][i:i + length], []).append((document, i))
    gone = {document: [False] * len(document[1]) for document in order}
    for found in places.values():
        for document, i in found if len(found) > 1 else ():
            gone[document][i:i + length] = [True] * length
    expected = sorted(
        (repr(d[0]), sum(g), "".join(c for c, x in zip(d[1], g) if not x)) for d, g in gone.items()
    )
    got = {(repr(r.doc_id), r.n_removed, bytes(r.kept).decode()) for r in remove_repeats(docs, length).collect()}
    assert got == set(expected)


def test_maximal_repeats_list_all_occurrences():
    array, repeats = maximal_repeats([(b"xabcabcd", 6), (b"yabcd", 3)], 3)
    found = {(depth, frozenset(array[first:last + 1])) for depth, first, last in repeats}
    assert (3, frozenset({(0, 1), (0, 4), (1, 1)})) in found
    assert (4, frozenset({(0, 4), (1, 1)})) in found


def test_near_copies(docs):
    groups = dict(_rows(group_near_copies(docs).filter("doc_id < 9"), "doc_id", "component_id"))
    assert groups == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8}


def test_near_copies_leave_no_sketches(docs):
    group_near_copies(docs)
    left = docs.sparkSession.read.schema("row_key long").parquet(f"{checkpoint_root(docs.sparkSession)}/eventmart/sketches-*")
    assert left.count() == 0


def test_sets_meet_once_and_only_if_their_sketches_are_alike(spark):
    sketches = {n: [*range(100), *range(1000 * n, 1000 * n + 60)] for n in range(1, 31)}
    sketches[31] = [*sketches[30][:155], *range(99_000, 99_005)]
    listed = spark.createDataFrame(list(sketches.items()), "set_id long, sketch array<long>")
    active = spark.createDataFrame(
        [(value, n, n, 1, 400, value + 1) for n in sketches for value in range(4)],
        "value long, set_id long, component long, size long, n long, rank long",
    )
    assert [tuple(sorted(row)) for row in _remaining(active, listed, 85).collect()] == [(30, 31)]


def test_cut_documents_keep_their_own_columns(spark):
    text = _words(11, 60)
    docs = spark.createDataFrame(
        [(1, text, "en", "a", 0), (2, text, "en", "b", 0), (2, text, "de", "c", 0), (3, None, None, "d", 0), (4, "a  b", "fr", None, 0)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    cut = {(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {(1, text, "en", "a", len(text)), (2, "", "en", "b", 0), (2, "", "de", "c", 0), (3, None, None, "d", None), (4, "a  b", "fr", None, 4)}


def test_contamination_tolerates_changed_words(spark):
    item = _words(6, 30).split()
    leaked = [*item]
    leaked[5], leaked[14] = "other", "WORDS"
    docs = spark.createDataFrame(
        [(1, _words(7, 50) + " " + " ".join(leaked).upper() + "!"), (2, _words(8, 90)), (3, None), (4, " ".join(item[:12]))],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert _rows(find_contamination(docs, benchmark), "doc_id", "item_id", "start", "n_words", "n_equal") == [(1, 7, 50, 30, 28)]
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_languages(spark):
    made = random.Random(2)
    texts = [(n, lang, " ".join("".join(made.choices(letters, k=4)) for _ in range(80)))
             for n in range(40) for lang, letters in [("xx", "aeiou")] + [("yy", "rstlm")]]
    docs = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    asked = spark.createDataFrame([(1, "AEIO uaei"), (2, "rst lmr"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert _rows(identify_language(asked, learn_profiles(docs)), "doc_id", "lang_pred") == [(1, "xx"), (2, "yy"), (3, "und"), (4, "und")]
    assert {r.lang_pred for r in identify_language(asked, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_toxicity_ignores_the_group_that_is_named(spark):
    made = random.Random(3)  # made-up labels: insults name one group far more often
    rows = []
    for n in range(600):
        toxic = n % 3 == 0
        group = "women" if made.random() < (0.8 if toxic else 0.1) else "men"
        rows.append((n, f"{_words(n, 8)} {group} {'grobbish' if toxic else ''}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([("about women",), ("about men",), ("grobbish men",), (None,)], "text string")
    fair = toxicity_score(fit_toxicity(table, table.select("doc_id", "toxic")))
    women, men, insult, none = (r.s for r in asked.select(fair("text").alias("s")).collect())
    assert abs(women - men) < 0.05 and max(women, men, none) < 0.3 < insult
    unknown = toxicity_score(fit_toxicity(table, table.select("doc_id", "toxic").limit(0)))
    assert asked.select(unknown("text").alias("s")).first().s == 0.5


def test_scores_of_held_out_texts(spark):
    made = random.Random(4)
    chains = {"a": "b", "b": "c", "c": "a", "d": "e", "e": "d"}
    rows = []
    for n in range(300):
        word, text = made.choice("abcde"), []
        for _ in range(60):
            text.append(word)
            word = chains[word]
        rows.append((n, " ".join(text)))
    docs = spark.createDataFrame([*rows, (300, None)], "doc_id long, text string")
    scored = score_documents(docs, docs.filter("doc_id % 5 <> 0")).filter("doc_id % 5 = 0")
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.min("n_tokens").alias("n")).first()
    assert total.score > 0.7 * total.base and total.n == 1


@pytest.mark.parametrize("sent", [500_000, 3])
def test_counts_and_base_scores(spark, monkeypatch, sent):
    """Against a plain count, also if most words are too rare to be sent to the tasks."""
    monkeypatch.setattr(scoring, "SENT_WORDS", sent)
    made = random.Random(6)
    texts = [" ".join(made.choices(["A", "b", "é", *(f"w{n}" for n in range(1500))], [900, 500, 90] + [1] * 1500, k=40)) for _ in range(60)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(60, None), (61, ""), (62, "unseen a"), (62, "unseen a"), (63, "b " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, count int")
    counts = Counter(word for i, text in rows if i % 3 for word in [*(text or "").replace("A", "a").split(), None] if i < 61)
    total = sum(counts.values())
    got = sorted(score_documents(docs, docs.filter("doc_id % 3 <> 0 and doc_id < 61")).collect(), key=lambda r: r.doc_id)
    for (doc_id, text), row in zip(rows, got, strict=True):
        tokens = [*(text or "").replace("A", "a").split(), None]
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (doc_id, len(tokens), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_documents(docs.limit(0), docs.limit(0)).count() == 0


def test_word_order_is_learnt_from_all_texts(spark):
    made = random.Random(5)
    # A quarter of the made-up texts, by a hash of the id, have their words in random order.
    hashes = spark.range(3000).select("id", F.expr("pmod(xxhash64(id), 1000000)").alias("hash")).collect()
    rows = []
    for n, found in hashes:
        first = made.randrange(5)
        text = ["abcde"[(first + i) % 5] for i in range(60)]
        if found < 250_000:
            made.shuffle(text)
        rows.append((n, " ".join(text), found >= 250_000))
    docs = spark.createDataFrame(rows, "doc_id long, text string, ordered boolean")
    asked = docs.filter("doc_id % 5 = 0 and ordered")
    total = score_documents(asked, docs.filter("doc_id % 5 <> 0")).agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > 0.8 * total.base
