"""Mix sources to target weights by systematic sampling.

Each document expects ``target / source size`` copies. Within a source the
expected copies are summed in a fixed order, one offset is added, and the document
is emitted once for every whole number that its part of the sum crosses. So the
number of copies is the expected one rounded down or up, and the source's total
stays near its target.

The order within a source is by size class, then by a hash. Sums are kept per
(source, size class, hash bucket) first, so no task needs a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

WEIGHTS = (5, 2, 1)  # given to the sources in code-point order, repeating
MOST = 3             # a source is repeated this often at most
BITS = 20            # expected copies are counted in units of 2 ** -20, so that sums are exact
BUCKETS = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    The total size is shared by weight. A target stops at ``most`` times its source's
    size and the excess is shared by the others. The sources that stop are those with
    the least size per weight, so one ordered pass finds the common rate of the rest.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    at = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (at + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * most)
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    rate = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("rate", rate)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    # The first source that stays below its cap sets the rate for itself and all after it.
    rows = rows.withColumn("common", F.max(fits).over(whole))
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap").cast("double")))
    return rows.select("source", "source_size", target.alias("target"))


def systematic_copies(rows: DataFrame, key: str, expected: Column, order: str, ident: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``copies``: how many whole numbers each row's part of the summed expectation crosses."""
    cell = [key, "_class", "_bucket"]
    rows = (rows.withColumn("_expected", F.round(expected * (1 << BITS)).cast("long"))
            .withColumn("_class", F.floor(F.log1p(order) * 10).cast("int"))
            .withColumn("_bucket", F.pmod(F.xxhash64(ident, F.lit(seed)), F.lit(BUCKETS)).cast("int")))
    cells = rows.groupBy(*cell).agg(F.sum("_expected").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), F.lit(1 << BITS))
    cells = cells.select(*[F.col(c).alias(f"_of{c}") for c in cell],
                         (F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) + offset).alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in cell]
    inside = Window.partitionBy(*cell).orderBy(order, ident).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_start") + F.sum("_expected").over(inside)
    crossed = F.shiftright(end, BITS) - F.shiftright(end - F.col("_expected"), BITS)
    return (rows.join(cells, same).withColumn("copies", crossed.cast("long"))
            .drop("_expected", "_start", *cell[1:], *[f"_of{c}" for c in cell]))


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for each row of ``doc_id, text, source``.

    ``size`` counts the words (runs without ASCII white space; 0 for a null text) and
    ``taken`` the words that the mix takes, repeats counted. A null source is a source of
    its own. The result depends only on the rows and the seed. Rows that repeat an id
    are sampled each for itself. No rows give no rows.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                               .alias("size")), "document_sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (systematic_copies(rows, "source", rate, "size", "doc_id", seed)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that repeat an id are all taken as often as the one taken least, if at all.
    Further columns may have any name.
    """
    copies = mixture(docs, seed).filter("copies > 0").groupBy("doc_id").agg(F.min("copies").cast("int").alias("copies"))
    whole = docs.select(F.struct("*").alias("row"))
    return (whole.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How the mix takes each row of the table ``documents`` in folder ``root``."""
    return mixture(spark.read.parquet(f"{root}/documents.parquet"))
