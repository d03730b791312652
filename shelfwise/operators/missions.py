"""Shopping missions: receipts grouped by the departments they buy from.

A receipt's profile is the share of its units per department.  Equal profiles become one
weighted row, dealt to partitions and ordered by the profile itself, so that clustering
starts from the same place however the receipts are stored.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.dealing import dealt
from shelfwise.operators.dimensions import category_hierarchy
from shelfwise.session import ensure_checkpoint_dir

#: Starts that are tried until every mission has receipts.
STARTS = 20


def profiles(sales_detail: DataFrame, product: DataFrame, category: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per receipt, the share of units sold per department, and the names of these columns."""
    departments = (product.join(category_hierarchy(category), "grp").where("dep IS NOT NULL")
                   .select("product_id", "dep").distinct())
    codes = sorted(r["dep"] for r in departments.select("dep").distinct().collect())  # two digits each
    names = [f"dep_{code}" for code in codes]
    (lines,) = dealt("sales_id", sales_detail.where("unit > 0").select("sales_id", "detail_id", "product_id", "unit"))
    units = (lines.dropDuplicates(["sales_id", "detail_id"])
             .join(departments, "product_id").groupBy("sales_id")
             .agg(F.sum("unit").alias("all"), *(F.sum(F.when(F.col("dep") == code, F.col("unit")).otherwise(0))
                                                .alias(name) for code, name in zip(codes, names, strict=True))))
    return units.select("sales_id", *((F.col(name) / F.col("all")).alias(name) for name in names)), names


def missions_by_size(weighted: DataFrame, names: list[str], k: int) -> DataFrame:
    """The weighted profiles with their ``mission``, numbered by receipts, most first."""
    shown = VectorAssembler(inputCols=names, outputCol="_profile").transform(weighted)
    for seed in range(STARTS):
        model = KMeans(k=k, featuresCol="_profile", predictionCol="_group", weightCol="receipts",
                       initSteps=5, maxIter=200, tol=1e-5, seed=seed).fit(shown)
        grouped = model.transform(shown)
        sizes = grouped.groupBy("_group").agg(F.sum("receipts").alias("n")).orderBy(F.desc("n"), "_group").collect()
        if len(sizes) == k:
            break
    else:
        raise RuntimeError(f"no start gave each of {k} missions a receipt")
    ranks = F.create_map(*(F.lit(x) for rank, row in enumerate(sizes, 1) for x in (row["_group"], rank)))
    return grouped.withColumn("mission", ranks[F.col("_group")])


def shopping_missions(sales_detail: DataFrame, product: DataFrame, category: DataFrame, k: int = 8) -> DataFrame:
    """The mission, 1 (the most receipts) to k, of every receipt that sold a known product.

    With k different profiles or fewer, each is a mission of its own.
    """
    spark = sales_detail.sparkSession
    ensure_checkpoint_dir(spark)
    receipts, names = profiles(sales_detail, product, category)
    receipts = receipts.checkpoint(eager=True)
    if not names:
        return receipts.select("sales_id", F.lit(1).alias("mission"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = (receipts.groupBy(*names).agg(F.count("*").alias("receipts"))
                .repartition(parts, *names).sortWithinPartitions(*names).checkpoint(eager=True))
    few = weighted.orderBy(F.desc("receipts"), *names).limit(k + 1).collect()
    if len(few) <= k:
        same = [(F.array(*names) == F.array(*(F.lit(row[name]) for name in names)), rank)
                for rank, row in enumerate(few, 1)]
        mission = F.coalesce(F.lit(None).cast("int"), *(F.when(test, rank) for test, rank in same))
        return receipts.select("sales_id", mission.alias("mission"))
    return (receipts.join(missions_by_size(weighted, names, k).select(*names, "mission"), names)
            .select("sales_id", "mission"))
