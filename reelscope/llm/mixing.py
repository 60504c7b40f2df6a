"""Mix sources to target weights by Pareto order sampling, with Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import WORD, stored, table

#: Steps of the sampling order; only the step where a source's words run out is ranked row by row.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target``: the size that each source gets in the mix.

    ``sources`` has one row per ``source`` with its ``source_size``.  In the order of
    their names, a null last, the sources weigh ``weights``, repeating.  Together they
    get ``share`` times all sizes.  None gets over ``most`` times its own size; what
    it would get beyond that goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    index = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), index.cast("int")).cast("double").alias("weight"))
    limit = (F.col("source_size") * most).cast("double")
    fills_first = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(fills_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((F.sum("source_size").over(Window.partitionBy()) * share - before)
             / F.sum("weight").over(fills_first.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighed.select("*", limit.alias("limit"), level.alias("level"), F.row_number().over(fills_first).alias("place"))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", open_level["level"] * F.col("weight")), "limit").alias("target"))


def _drawn(sized: DataFrame, rates: DataFrame, most: float, seed: int, id_col: str) -> DataFrame:
    """Adds each document's certain ``copies`` and its place ``draw`` in the sampling order.

    The place is the random odds divided by the inclusion odds, brought into 0 to 1;
    it is null for a document whose expected copies are a whole number.
    """
    joined = sized.join(rates, sized["source"].eqNullSafe(rates["of_source"])).drop("of_source")
    expected = F.least(F.lit(float(most)), F.col("rate") * F.col("weight"))
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.col("uniform") / (1 - F.col("uniform")) * (1 - F.col("part")) / F.col("part")
    return (joined.withColumn("expected", expected)
            .withColumn("copies", F.floor(F.col("expected") + 1e-12))
            .withColumn("part", F.greatest(F.lit(0.0), F.col("expected") - F.col("copies")))
            .withColumn("uniform", uniform)
            .withColumn("draw", F.when(F.col("part") > 1e-12, odds / (1 + odds)))
            .drop("expected", "part", "uniform"))


def _cuts(drawn: DataFrame, id_col: str) -> DataFrame:
    """Per source: ``cut``, the last place taken in the sampling order, and ``extra``, one
    document behind it whose size best fills what is still missing."""
    by_source = Window.partitionBy("source")
    certain = drawn.groupBy("source", F.floor(F.col("draw") * STEPS).alias("step")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("copies")).alias("certain"), F.first("target").alias("target"))
    missing = F.col("target") - F.sum("certain").over(by_source)
    running = F.coalesce(F.sum("words").over(by_source.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = (certain.withColumn("missing", missing).where("step is not null")
             .withColumn("before", running).where("before <= missing")
             .groupBy("source").agg(F.max("step").alias("last_step"), F.max_by("before", "step").alias("before"), F.first("missing").alias("missing")))
    last = steps.withColumnRenamed("source", "s")
    near = drawn.join(last, drawn["source"].eqNullSafe(last["s"])).drop("s")
    order = by_source.orderBy("draw", id_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (near.where(F.floor(F.col("draw") * STEPS) == F.col("last_step"))
              .withColumn("total", F.col("before") + F.sum("size").over(order)))
    ends = ranked.where("total <= missing").groupBy("source").agg(F.max("draw").alias("cut"), F.max("total").alias("filled"))
    ends = steps.join(ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), F.coalesce("cut", F.col("last_step") / STEPS - 1e-9).alias("cut"),
        (F.col("missing") - F.coalesce("filled", "before")).alias("gap"))
    ends = stored(ends, "mix-cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    extra = (drawn.join(ends, F.col("source").eqNullSafe(F.col("s"))).where("draw > cut").where(off < F.col("gap"))
             .groupBy("source").agg(F.min(F.struct(off.alias("off"), F.col("draw"), F.col(id_col).alias("id"))).alias("found")))
    return ends.join(extra, F.col("s").eqNullSafe(F.col("source")), "left").select(
        F.col("s").alias("of_source"), "cut", F.col("found.id").alias("extra"))


def _plan(documents: DataFrame, weights: list[float], share: float, most: float, seed: int, id_col: str, text_col: str,
          source_col: str, weight: Column | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sizes of all documents, and per source its rate and where its sample ends."""
    sized = stored(documents.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _weight(weight)), "sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighed"))
    targets = source_targets(sums, weights, share, most)
    again = sums.select(F.col("source").alias("of_source"), "weighed")
    rates = stored(targets.join(again, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "of_source", "source_size", "target",
        F.coalesce(F.try_divide("target", "weighed"), F.lit(0.0)).alias("rate")), "mix-rates")
    return sized, rates, stored(_cuts(_drawn(sized, rates, most, seed, id_col), id_col), "mix-extras")


def _weight(weight: Column | None) -> Column:
    return (F.lit(1.0) if weight is None else F.greatest(weight.cast("double"), F.lit(1e-9))).alias("weight")


def _with_copies(rows: DataFrame, rates: DataFrame, cuts: DataFrame, most: float, seed: int, id_col: str) -> DataFrame:
    """Adds ``copies`` to rows that have an id, a ``source`` and a ``weight``."""
    more = F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False)) | F.coalesce(F.col(id_col) == F.col("extra"), F.lit(False))
    return (_drawn(rows, rates, most, seed, id_col)
            .join(cuts, F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("copies", F.col("copies") + more.cast("long")))


def mix(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight: Column | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Each source gets the size that :func:`source_targets` allots.  A document's
    expected copies follow from its source's target and its own positive ``weight``
    (all alike by default), ``most`` at the highest.  Its whole copies are certain.
    The rest is a Pareto order sample of fixed size: documents are taken by their
    random odds divided by their inclusion odds until the words allotted are reached,
    then one more whose size best fills the gap.  ``taken`` is size times copies.

    The draw is a hash of id and seed, so reruns agree, and rows that repeat an id
    share one draw.  A null text has size 0, a null source is a source of its own,
    and an empty table gives an empty result.
    """
    sized, rates, cuts = _plan(documents, weights, share, most, seed, id_col, text_col, source_col, weight)
    return _with_copies(sized, rates, cuts, most, seed, id_col).select(
        id_col, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def resample(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight: Column | None = None) -> DataFrame:
    """The rows of ``documents``, each as often as :func:`mix` takes it.  Texts are not shuffled."""
    _, rates, cuts = _plan(documents, weights, share, most, seed, id_col, text_col, source_col, weight)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), _weight(weight))
    repeated = _with_copies(rows, rates, cuts, most, seed, "id").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies"))))
    return repeated.where("copy > 0").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: sources weigh 5, 2 and 1 in turn and fill 150 % of the corpus."""
    return mix(table(spark, data_dir, "documents"), weights=[5.0, 2.0, 1.0])
