"""Group spelling variants: words one edit apart, found by composing finite automata of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire.llm.common import stored
from lampwire.operators.joins import broadcast_if_small

#: Letters that make up words, as a character class body.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words with the same first letters that one automaton takes at most.
AUTOMATON_WORDS = 50_000


class State:
    """A state of a minimal acceptor: its letters lead to other states; it is final if a word may end here."""

    __slots__ = ("final", "next")

    def __init__(self, final: bool, following: dict[str, State]):
        self.final, self.next = final, following


def acceptor(words: list[str]) -> State:
    """The minimal acceptor of sorted, distinct words: equal ends of words share their states."""
    known: dict[tuple, State] = {}
    last, path = "", [State(False, {})]  # path: the states along the last word, which may still get letters

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            same = known.setdefault((state.final, *((x, id(after)) for x, after in state.next.items())), state)
            path[-1].next[last[len(path) - 1]] = same

    for word in words:
        shared = len(commonprefix([last, word]))
        close(shared)
        path += [State(False, {}) for _ in word[shared:]]
        path[-1].final, last = True, word
    close(0)
    return path[0]


def common_ends(one: State, other: State) -> list[str]:
    """All that both states accept."""
    found, waiting = [], [("", one, other)]
    while waiting:
        end, one, other = waiting.pop()
        if one.final and other.final:
            found.append(end)
        waiting += [(end + x, one.next[x], other.next[x]) for x in one.next.keys() & other.next.keys()]
    return found


def one_edit_pairs(start: State) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words one edit apart: the acceptor composed with a one-edit transducer and itself.

    Up to the edit both words are in one state, after it they read the same
    letters.  A letter that is added to a run of itself counts at the run's end only.
    """
    @cache
    def edits(state: State) -> list[tuple[str, str]]:
        """Pairs of ends whose first letter is replaced, or deleted from one of them."""
        found, letters = [], list(state.next.items())
        for i, (x, after) in enumerate(letters):
            found += [(x + end, y + end) for y, other in letters[:i] for end in common_ends(after, other)]
            if state.final or len(letters) > 1:
                found += [(x + end, end) for end in common_ends(after, state) if end[:1] != x]
        return found

    waiting = [("", start)]
    while waiting:
        head, state = waiting.pop()
        for one, other in edits(state):
            yield head + one, head + other
        waiting += [(head + x, after) for x, after in state.next.items()]


def _compose(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among those that start alike, for some values of ``head``."""
    out = []
    for head, part in rows.groupby("head"):
        count = dict(zip(part["word"], part["n"], strict=True))
        near: dict[str, tuple[int, int, str]] = {}
        for pair in one_edit_pairs(acceptor(sorted(w[len(head):] for w in count))):
            one, other = (head + x for x in pair)
            for word, found in ((one, other), (other, one)):
                n, down, best = near.get(word, (0, 1, ""))
                near[word] = (n + 1, *min((down, best), (-count[found], found)))
        out += [(word, *x) for word, x in near.items()]
    return pd.DataFrame(out, columns=["word", "n_near", "down", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: how many they are, and the most frequent one.

    The vocabulary is cut by initial state: by the first letters, as many as
    it takes until at most ``AUTOMATON_WORDS`` words share them.  Each part is
    composed in memory.  Edits inside these first letters are found before
    that by joins: two words are near with an edit at a letter if all before
    and all after it is equal.  So no group grows with the vocabulary.

    Needs distinct ``word`` with ``n``.  Returns ``word, n_near, down, best``;
    ``down`` is minus the count of ``best``.
    """
    waiting, steps, alike = words.select("word", "n"), [], []
    at = 0
    while True:
        level = waiting.withColumn("head", F.substring("word", 1, at))
        crowded = stored(level.groupBy("head").count().where(F.col("count") > AUTOMATON_WORDS).select("head"), "crowded")
        if crowded.isEmpty():
            alike.append(level)
            break
        crowded = broadcast_if_small(crowded)
        alike.append(level.join(crowded, "head", "left_anti").select("word", "n", "head"))
        steps.append(stored(level.join(crowded, "head").withColumn("at", F.lit(at)), "crowded-words"))
        waiting = steps[-1].where(F.char_length("word") > at).select("word", "n")
        at += 1
    parts = max(1, -(-words.count() // AUTOMATON_WORDS))
    late = (reduce(DataFrame.unionByName, alike).groupBy(F.pmod(F.xxhash64("head"), F.lit(parts)))
            .applyInPandas(_compose, "word string, n_near long, down long, best string"))
    found = late.unionByName(_early_edits(reduce(DataFrame.unionByName, steps))) if steps else late
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("down", "best")).alias("top"))
            .select("word", "n_near", "top.*"))


def _early_edits(steps: DataFrame) -> DataFrame:
    """Near words whose edit is at letter ``at`` of ``word``, right after ``head``."""
    letter, rest = F.expr("substring(word, at + 1, 1)"), F.expr("substring(word, at + 2)")
    member = F.struct("word", "n", "letter")
    cut = steps.where("char_length(word) > at").select("head", rest.alias("rest"), "word", "n", letter.alias("letter"))
    whole = steps.select("head", F.expr("substring(word, at + 1)").alias("rest"), "word", "n", F.lit("").alias("letter"))
    # At most one word for each letter, and the word without one; a letter before a run of itself counts at the run's end.
    same = (cut.unionByName(whole).groupBy("head", "rest").agg(F.collect_list(member).alias("all")).where(F.size("all") > 1)
            .select(F.explode("all").alias("own"), "all", F.substring("rest", 1, 1).alias("first")))
    apart = F.filter("all", lambda x: (x["letter"] != F.col("own.letter"))
                     & ((x["letter"] != "") & (F.col("own.letter") != "") | (F.concat(x["letter"], "own.letter") != F.col("first"))))
    top = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("down"), x["word"].alias("best"))))
    return (same.select("own.word", apart.alias("near")).where(F.size("near") > 0)
            .select("word", F.size("near").cast("long").alias("n_near"), top.alias("top")).select("word", "n_near", "top.*"))


def word_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_length`` letters in the whole texts, with A to Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings to the frequent word that they most likely stand for.

    ``words`` holds one ``word`` per occurrence; rows without one are left out.  Words of at
    least ``min_length`` code points and ``min_count`` occurrences count.  Two are near if they
    differ by exactly one inserted, deleted or replaced code point.  The form of
    a word is its most frequent near word (of equal ones the first in code-point
    order), if that occurs ``ratio`` times as often.  Following forms leads to the root.

    Returns ``word, form, root, n, n_near, form_n``; ``form`` and ``form_n`` are null for words that stand for themselves.
    """
    counted = stored(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= min_count), "words")
    leads = -F.col("down") >= F.col("n") * ratio
    found = stored(counted.join(near_words(counted), "word", "left")
                   .select("word", F.when(leads, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(leads, -F.col("down")).alias("form_n")), "forms")
    # Counts rise along the way, so it has an end; each turn doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
