"""Spelling variants: frequent words that differ by one letter, grouped under the most common form.

Two such words have nearly the same letters. With letter counts as vectors, the squared distance of two
words is at most two: one letter replaced changes two counts by one, one inserted changes one. NumPy
products of blocks of these vectors give all distances of two blocks at once, and only pairs that are close
enough are compared letter by letter.

Blocks hold words of one length whose letters fall into the same number from each of seven groups of
letters. One changed letter moves at most one count up and another down, which leaves few blocks that a
block has to meet: some of its own length and some of the next. They visit its task one after the other, so
that no task holds more than two blocks.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import materialize

RUN = re.compile("[a-zÀ-ÿ]+")
# Different words that a task counts before it sends them on; bounds memory, not results.
COUNTED = 300_000
GROUPS = 7
# Each group's count takes nine bits of a block's number; longer words share the last one.
BITS, MOST = 9, 510
# Words of a block that are multiplied at a time.
STEP = 2000


def lower(text: str | None) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return (text or "").encode().lower().decode()


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` for the frequent runs of Latin letters in whole texts, A-Z as a-z."""

    def count(batches):
        found = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())
            })

        for batch in batches:
            for text in batch.column(0):
                found.update(word for word in RUN.findall(lower(text.as_py())) if len(word) >= least_length)
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _block_number():
    """A word's block: the counts of its letters from each group, packed into one number."""
    letters = [chr(code) for code in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
    number = F.lit(0).cast("long")
    for group in range(GROUPS):
        others = "".join(letter for letter in letters if ord(letter) % 32 % GROUPS != group)
        number += F.least(F.length(F.translate("word", others, "")), F.lit(MOST)).cast("long") * (1 << BITS * group)
    return number


def _letter_counts(words: list[str]) -> np.ndarray:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8) % 32
    places = np.repeat(np.arange(len(words)), sizes) * 32 + letters
    return np.bincount(places, minlength=32 * len(words)).reshape(-1, 32).astype(np.float32)


def one_letter_apart(word: str, other: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(word) > len(other):
        word, other = other, word
    if word == other or len(other) - len(word) > 1:
        return False
    same = next((at for at, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    return word[same + (len(word) == len(other)):] == other[same + 1:]


def near_pairs(words: list[str], others: list[str] | None = None) -> list[tuple[int, int]]:
    """Positions of the words one letter apart: within one block, or between two."""
    found, within = [], others is None
    others = words if within else others
    for low in range(0, len(words), STEP):
        left = _letter_counts(words[low:low + STEP])
        for start in range(low if within else 0, len(others), STEP):
            right = _letter_counts(others[start:start + STEP])
            distance = (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * (left @ right.T)
            for a, b in zip(*(index.tolist() for index in np.nonzero(distance <= 2))):
                if (not within or low + a < start + b) and one_letter_apart(words[low + a], others[start + b]):
                    found.append((low + a, start + b))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that are one letter apart, both ways round."""
    members = F.sort_array(F.collect_list(F.struct("word", "n")))
    blocks = materialize(
        words.groupBy(_block_number().alias("block")).agg(members.alias("m")).select("block", "m.word", "m.n"), "word-blocks"
    )
    up = [1 << BITS * group for group in range(GROUPS)]
    moves = [0, *up, *(a - b for at, a in enumerate(up) for b in up[:at])]
    visits = blocks.select(F.explode(F.array(*(F.lit(move).cast("long") for move in moves))).alias("move"), "*").select(
        (F.col("block") + F.col("move")).alias("block"), (F.col("move") != 0).alias("visits"), "word", "n"
    )

    def meet(batches):
        block, home, sizes = None, [], []
        for batch in batches:
            out = [], [], []
            for number, visits, words, counts in zip(*(batch.column(i) for i in range(4))):
                words, counts, number = words.as_py(), counts.as_py(), number.as_py()
                if not visits.as_py():
                    block, home, sizes = number, words, counts
                    pairs = near_pairs(home)
                else:
                    pairs = near_pairs(home, words) if number == block else []
                for a, b in pairs:
                    for column, pair in zip(out, ((home[a], words[b]), (words[b], home[a]), (counts[b], sizes[a]))):
                        column += pair
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())],
                names=["word", "near", "near_n"],
            )

    # A block's own words come first; blocks that nobody is at home in get visits that end there.
    ordered = visits.repartition("block").sortWithinPartitions("block", "visits")
    return ordered.mapInArrow(meet, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where a chain of forms ends. Each pass doubles the steps that are taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(
            roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots"
        )


def group_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every frequent word.

    Words are maximal runs of the letters A-Z, a-z and those from U+00C0 to U+00FF in whole texts, A-Z as
    a-z, with ``least_length`` letters and ``least_count`` occurrences at least. ``n_near`` counts the words
    one letter apart. ``form`` is the most frequent of them (of several, the first in code-point order) if it
    occurs ``times`` as often as the word, else null; ``root`` is where following forms ends. Null texts have
    no words, and every row of a repeated text counts.
    """
    words = materialize(count_words(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = (-F.col("best.n") >= times * F.col("n"))
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n"),
    ), "spellings")
    return known.join(_last_forms(known.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
