"""Quality rules: repetition and length checks, and perplexity bands of an n-gram model.

The model is a modified Kneser-Ney model of characters within words.  Spark counts
its n-grams over the whole corpus and derives its probabilities.  An n-gram is four
16-bit character codes in one number, so a shorter one is the same number with its
oldest code masked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table

ORDER = 4
START, STOP = 2, 3
#: How far from its language's median a document's perplexity may lie, in spreads.
LOWER, UPPER = 8.0, 8.0
#: The least spread of a language's bands, in nats per word.
LEAST_SPREAD = 0.25
#: Text bytes that a task takes at once.
TAKEN = 16 << 20
#: Distinct n-grams that a task gathers before it hands its counts on.
GATHERED = 1 << 20


@dataclass
class Words:
    """The words of a batch of texts: the distinct ones, and which of them stands where."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        split = pc.ascii_split_whitespace(texts)
        flat = split.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        index = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        coded = flat.filter(real).dictionary_encode()
        kept = index[real.to_numpy(zero_copy_only=False)]
        return cls(coded.dictionary, coded.indices.to_numpy(), np.bincount(kept, minlength=len(texts)))

    def sums(self, of_distinct: np.ndarray) -> np.ndarray:
        """Per text, the sum of a number that each distinct word has."""
        running = np.concatenate([[0], np.cumsum(of_distinct[self.codes])])
        ends = np.cumsum(self.counts)
        return running[ends] - running[ends - self.counts]


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TAKEN)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words, from each word's first character to its end, and how many each word has."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < 0xE000, points, 0xE000 + points % 0x1900).astype(np.uint64)
    lengths = sizes + ORDER
    begins = np.cumsum(lengths) - lengths
    padded = np.full(int(lengths.sum()), START, np.uint64)
    padded[np.repeat(begins + ORDER - 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(codes))] = codes
    padded[begins + lengths - 1] = STOP
    grams = np.zeros(len(padded), np.uint64)
    for back in range(ORDER):
        grams[back:] |= padded[:len(padded) - back] << np.uint64(16 * back)
    ends = np.ones(len(padded), bool)
    for back in range(ORDER - 1):
        ends[begins + back] = False
    return grams[ends], sizes + 1


def ngram_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each n-gram occurs in each language: ``lang``, ``gram``, ``n``.  A null language is the empty one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for language, (grams, n) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])
            found.clear()

        for batch in (part for whole in batches for part in _slices(whole, 0)):
            languages = pc.fill_null(batch.column(1), "")
            for language in pc.unique(languages).to_pylist():
                words = Words.of(pc.fill_null(batch.column(0).filter(pc.equal(languages, language)), ""))
                grams, sizes = ngrams(words.distinct)
                weights = np.repeat(np.bincount(words.codes, minlength=len(words.distinct)), sizes)
                old = found.get(language, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                distinct, place = np.unique(np.concatenate([old[0], grams]), return_inverse=True)
                found[language] = distinct, np.bincount(place, np.concatenate([old[1], weights]), len(distinct)).astype(np.int64)
            if sum(len(grams) for grams, _ in found.values()) > GATHERED:
                yield from flush()
        yield from flush()

    partial = documents.select(text_col, lang_col).mapInArrow(counted, "lang string, gram long, n long")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def model_table(counts: DataFrame) -> DataFrame:
    """The model: ``lang``, ``order``, ``gram`` and ``log_p``, or, for a context, ``log_rest``: what it leaves to shorter n-grams.

    The longest n-grams use their counts, shorter ones the number of different
    characters before them.  Each order has three discounts, from its own counts of
    counts, for n-grams seen once, twice and more often.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1).cast("long")).alias("gram")
        levels.append(stored(levels[-1].select("lang", shorter).groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")), "ngrams"))
    entries, below = [], None
    for order, level in enumerate(reversed(levels), 1):
        seen = [F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in range(1, 5)]
        ratio = F.coalesce(F.try_divide("n1", F.col("n1") + 2 * F.col("n2")), F.lit(0.5))
        cuts = [F.least(F.lit(i - 0.05), F.greatest(F.lit(0.05), F.coalesce(
            i - (i + 1) * ratio * F.try_divide(f"n{i + 1}", f"n{i}"), F.lit(i * 0.5)))).alias(f"d{i}") for i in (1, 2, 3)]
        # Stored, so that its size is known and a join with it does not deal the n-grams by language.
        discounts = stored(level.groupBy("lang").agg(*seen, F.count(F.lit(1)).alias("kinds")).select("lang", "kinds", *cuts), "ngram-discounts")
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        context = Window.partitionBy("lang", "context")
        rated = (level.join(discounts, "lang").withColumn("context", F.shiftrightunsigned("gram", 16))
                 .withColumn("cut", cut).withColumn("total", F.sum("n").over(context)).withColumn("rest", F.sum("cut").over(context) / F.col("total")))
        if below is None:
            p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") / (F.col("kinds") + 1)
        else:
            rated = rated.withColumn("tail", F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1).cast("long"))).join(below, ["lang", "tail"])
            p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") * F.col("p_below")
        rated = stored(rated.select("lang", "gram", "context", "rest", "kinds", p.alias("p")), "ngram-rates")
        below = rated.select("lang", F.col("gram").alias("tail"), F.col("p").alias("p_below"))
        entries.append(rated.select("lang", F.lit(order).alias("order"), "gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_rest")))
        entries.append(rated.select("lang", "context", "rest").distinct().select(
            "lang", F.lit(order).alias("order"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("log_p"), F.log("rest").alias("log_rest")))
    whole = entries[0]
    for part in entries[1:]:
        whole = whole.unionByName(part)
    return whole


class NgramModel:
    """Log probabilities by language and order, in arrays sorted by the n-grams' 64-bit codes.

    A code names its n-gram exactly, so no two share an entry.  The arrays grow with the
    distinct n-grams of the corpus: 12 bytes for each n-gram and each context, in every task.
    """

    def __init__(self, rows: DataFrame):
        self._known: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        self._rest: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        names = [r["lang"] for r in rows.select("lang").distinct().collect()]
        for order in range(1, ORDER + 1):
            for into, name in ((self._known, "log_p"), (self._rest, "log_rest")):
                for language in names:
                    own = (F.col("lang") == language) & (F.col("order") == order) & F.col(name).isNotNull()
                    part = rows.where(own).select("gram", F.col(name).cast("float")).toArrow()
                    grams = part["gram"].to_numpy().view(np.uint64)
                    place = np.argsort(grams)
                    into[language, order] = grams[place], part[name].to_numpy()[place]

    @staticmethod
    def _look_up(arrays: tuple[np.ndarray, np.ndarray] | None, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if arrays is None or not len(arrays[0]):
            return np.zeros(len(grams), np.float32), np.zeros(len(grams), bool)
        keys, values = arrays
        place = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return values[place], keys[place] == grams

    def word_scores(self, words: pa.Array, language: str) -> np.ndarray:
        """The log probability of each word, its end included."""
        grams, sizes = ngrams(words)
        distinct, place = np.unique(grams, return_inverse=True)
        scores, left = np.zeros(len(distinct)), np.arange(len(distinct))
        for order in range(ORDER, 0, -1):
            short = distinct[left] & np.uint64((1 << 16 * order) - 1)
            value, known = self._look_up(self._known.get((language, order)), short)
            scores[left[known]] += value[known]
            left, short = left[~known], short[~known]
            rest, seen = self._look_up(self._rest.get((language, order)), short >> np.uint64(16))
            scores[left] += np.where(seen, rest, 0)
        scores[left] += -np.log(1 << 16)
        return np.add.reduceat(scores[place], np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)


def _repeats(words: Words) -> np.ndarray:
    """Per text, the words that lie in a three-word window found twice or more in it."""
    codes, text = words.codes.astype(np.uint64), np.repeat(np.arange(len(words.counts)), words.counts)
    if len(codes) < 3:
        return np.zeros(len(words.counts), np.int64)
    inside = text[2:] == text[:-2]
    key = text[:-2].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    for part in (codes[:-2], codes[1:-1], codes[2:]):
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    _, place, n = np.unique(key[inside], return_inverse=True, return_counts=True)
    again = np.zeros(len(codes), bool)
    starts = np.flatnonzero(inside)[n[place] > 1]
    for i in range(3):
        again[starts + i] = True
    return np.bincount(text[again], minlength=len(words.counts))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    lines = split.flatten().dictionary_encode()
    real = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[lines.indices.to_numpy()]
    keys = text[real] * np.int64(len(lines.dictionary) + 1) + lines.indices.to_numpy()[real]
    distinct = np.unique(keys) // (len(lines.dictionary) + 1)
    return np.bincount(text[real], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measures(documents: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, and ``log_perplexity``
    (nats per word under the model of its language; null without words).

    A run of characters without a letter or digit costs nats but is no word, so marks
    strewn between or behind words raise the perplexity."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, 1)):
            texts, languages = pc.fill_null(batch.column(1), ""), pc.fill_null(batch.column(2), "")
            words = Words.of(texts)
            chars = words.sums(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64))
            nats, language = np.zeros(len(texts)), np.array(languages.to_pylist(), object)
            for one in set(language):
                own = np.flatnonzero(language == one)
                part = Words.of(texts.take(pa.array(own)))
                nats[own] = -part.sums(shared.value.word_scores(part.distinct, one))
            columns = [words.counts, chars, pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False), _repeated_lines(texts), _repeats(words)]
            spelt = words.sums(pc.match_substring_regex(words.distinct, r"[\p{L}\p{N}]").to_numpy(zero_copy_only=False).astype(np.int64))
            perplexity = pa.array(nats / np.maximum(1, spelt), mask=words.counts == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, pa.int64()) for c in columns), perplexity],
                                             [id_col, "language", *names, "log_perplexity"])

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, language string, {', '.join(f'{name} long' for name in names)}, log_perplexity double"
    return documents.select(id_col, text_col, lang_col).mapInArrow(measured, schema)


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    A text fails the base rules with under 50 words, or if over half its words lie in
    repeated three-word windows.  The others are kept if their perplexity lies within
    the bands of their language: its median, plus and minus a multiple of its spread
    (the median distance from the median).  A null text has no words.
    """
    counts = stored(ngram_counts(documents, text_col, lang_col), "ngram-counts")
    model = NgramModel(stored(model_table(counts), "ngram-model"))
    found = measures(documents, model, id_col, text_col, lang_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = stored(found.withColumn("base_failed", failed), "text-measures")
    good = found.where("not base_failed").select("language", "log_perplexity")
    middle = good.groupBy("language").agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle"))
    same = lambda side: F.col("language").eqNullSafe(F.col(side))
    middles = stored(middle.withColumnRenamed("language", "l"), "perplexity-medians")
    spread = good.join(middles, same("l")).groupBy("language").agg(
        F.first("middle").alias("middle"), F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10000).alias("spread"))
    bands = stored(spread.select(
        F.col("language").alias("l"), (F.col("middle") - LOWER * F.greatest("spread", F.lit(LEAST_SPREAD))).alias("low"),
        (F.col("middle") + UPPER * F.greatest("spread", F.lit(LEAST_SPREAD))).alias("high")), "perplexity-bands")
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return found.join(bands, same("l"), "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "log_perplexity", "low", "high")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all ``documents``."""
    return judge(table(spark, data_dir, "documents"))
