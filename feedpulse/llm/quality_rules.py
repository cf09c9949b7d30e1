"""Quality rules for documents: repeated text, and how far a text strays from its language.

A document's characters (by class) and its common words are counted as histograms and compared with the mean
histograms of its language by the Jensen-Shannon distance: 0 for equal shares, 1 for no overlap at all.
Everything is computed by SQL functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.stages import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Character classes, taken out of the text one after another; what is left is a class of its own.
CLASSES = ("[a-z]+", r"[\x20\t]+", "[A-Z]+", r"\p{L}+", r"[.,;:'\"()-]+", r"[\n-\r]+", "[0-9]+", "[!?]+")
#: No class above holds any of these, so they are counted in what is left.
SYMBOLS = "[#*$%&|<>]"
#: Words in a repeated passage, and how many common words each language is known by.
WINDOW, COMMON_WORDS = 5, 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in passages of WINDOW words that the text holds more than once.

    Each step is a column of its own, so that sets and sorts run as compiled code on plain numbers; inside
    one nested function they would be interpreted value by value.
    """
    codes, passages, ordered, places = (F.col(c) for c in ("codes", "passages", "ordered", "places"))

    def has_twin(pair: Column, n: Column) -> Column:
        return (F.coalesce(F.get(ordered, n - 1)["hash"] == pair["hash"], F.lit(False))
                | F.coalesce(F.get(ordered, n + 1)["hash"] == pair["hash"], F.lit(False)))

    whole = F.slice(codes, 1, F.greatest(F.size(codes) - (WINDOW - 1), F.lit(0)))
    pairs = F.transform(passages, lambda value, n: F.struct(value.alias("hash"), n.alias("place")))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(places, start, lambda done, at: F.struct(
        at.alias("last"), (done["total"] + F.least(F.lit(WINDOW), at - done["last"])).alias("total")))["total"]
    return (docs.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
            .withColumn("passages", F.transform(whole, lambda code, n: F.xxhash64(
                code, *(F.get(codes, n + i) for i in range(1, WINDOW)))))
            .withColumn("ordered", F.when(F.size(F.array_distinct(passages)) < F.size(passages), F.sort_array(pairs)))
            .withColumn("places", F.sort_array(F.transform(F.filter(ordered, has_twin), lambda pair: pair["place"])))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("codes", "passages", "ordered", "places"))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda known: F.size(known) - F.size(F.array_distinct(known)))


def _class_counts(text: Column) -> Column:
    """Characters of each class, then all others, then the symbols among these, as an array."""
    def step(rest: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(rest), F.regexp_count(rest, F.lit(SYMBOLS)))
        return _let(F.regexp_replace(rest, classes[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), step(left, classes[1:])))
    return step(text, CLASSES)


def _characters(text: Column) -> Column:
    """Characters in words, symbols and the shares of all classes, from one pass over the text."""
    blank = [CLASSES.index(r"[\x20\t]+"), CLASSES.index(r"[\n-\r]+")]
    return _let(_class_counts(text), lambda counts: F.struct(
        (F.length(text) - counts[blank[0]] - counts[blank[1]]).cast("long").alias("word_chars"),
        counts[len(CLASSES) + 1].cast("long").alias("n_symbols"),
        _shares(F.slice(counts, 1, len(CLASSES) + 1)).alias("chars")))


def _word_counts(words: Column, known: Column, common: Column) -> Column:
    """How often each common word occurs, and all other words together, as an array; ``known`` are the common ones."""
    return F.array(*(F.coalesce(F.size(known) - F.size(F.array_remove(known, F.get(common, F.lit(n)))), F.lit(0))
                     for n in range(COMMON_WORDS)), F.size(words) - F.size(known))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda done, n: done + n)
    return _let(total, lambda every: F.transform(counts, lambda n: F.coalesce(F.try_divide(n, every), F.lit(0.0))))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda done, n: done + n) / 2, F.lit(0.0)))


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """The words that most documents of each language hold: ``lang`` and ``common``, an array."""
    words = docs.select("lang", F.explode(F.array_distinct(_words_of(F.col("text")))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    best = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("at", F.row_number().over(order))
    return best.where(F.col("at") <= count).groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def judge_documents(docs: DataFrame, most_divergence: float = 0.3, chance: float = 2.0,
                    least_words: int = 50) -> DataFrame:
    """Count the faults of every document and say whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; ``lang`` is used if present, and documents without one are compared
    with each other.  Other columns are ignored, and repeated rows are rows of their own.  A null text counts
    as empty.  Returns one row per row:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word
      that equal an earlier line) and ``n_repeat_words`` (words in five-word passages that the text repeats);
    * ``base_failed``: fewer than 10 words, or more than 20 % of them in repeated passages;
    * ``char_divergence`` and ``word_divergence``: Jensen-Shannon distances from the language's mean shares;
    * ``kept``: false if ``base_failed``, or if both distances together pass ``most_divergence`` by more than
      chance explains, which is about ``chance`` divided by the root of the number of words.  Texts of fewer than
      ``least_words`` words say too little about their distribution and are not judged by it.
    """
    lang = F.coalesce("lang", F.lit("und")) if "lang" in docs.columns else F.lit("und")
    texts = docs.select("doc_id", lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    common = F.coalesce("common", F.array().cast("array<string>"))
    split = texts.join(stored(common_words(texts)), "lang", "left").select(
        "doc_id", "lang", common.alias("common"), _words_of(F.col("text")).alias("words"),
        _characters(F.col("text")).alias("characters"), _repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"))
    known = F.filter("words", lambda word: F.array_contains("common", word))
    counted = split.withColumn("known", known).withColumn(
        "counts", _word_counts(F.col("words"), F.col("known"), F.col("common")))
    measured = stored(_with_repeated_words(counted).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "n_repeat_words", "n_dup_lines", "characters.*",
        _shares(F.col("counts")).alias("usual")))

    def mean(column: str, size: int) -> Column:
        return F.array(*(F.avg(F.col(column)[n]) for n in range(size))).alias(f"mean_{column}")

    long_enough = F.col("n_words") >= least_words
    means = stored(measured.where(long_enough).groupBy("lang").agg(
        mean("chars", len(CLASSES) + 1), mean("usual", COMMON_WORDS + 1)))
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    far = F.col("char_divergence") + F.col("word_divergence") > most_divergence + chance / F.sqrt(n_words)
    return (measured.join(means, "lang", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    divergence(F.col("chars"), F.col("mean_chars")).alias("char_divergence"),
                    divergence(F.col("usual"), F.col("mean_usual")).alias("word_divergence"))
            .withColumn("base_failed", (n_words < 10) | (100 * repeated > 20 * n_words))
            .withColumn("kept", ~F.col("base_failed") & ~((n_words >= least_words) & F.coalesce(far, F.lit(False))))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "char_divergence", "word_divergence"))
