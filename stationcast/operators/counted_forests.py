"""Random forests grown from counts of equal rows, for many fits over one large table.

A tree sees each feature only as one of 32 bins, so rows with equal bins are
equal to it.  The rows are binned once.  Each tree then needs its bootstrap
sample only as one weight and one mean label per combination of bins, and there
are never more combinations than bins allow, however many rows there are.  MLlib
grows every tree from these, so a fit's time and memory hardly grow with the rows.

A row's bootstrap draws are hashes of its key and the tree's number.  Tree 3 of
a small forest is therefore tree 3 of a larger one, and is grown once for both.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.group_forests import BINS, bootstrap_weight
from stationcast.tables import store_table

#: Cuts between bins are chosen among so many quantiles, so that a common value does not use up the cuts of rarer ones.
QUANTILES = 1_000
#: Trees grown at the same time.
PARALLEL_TREES = 8


def bin_cuts(rows: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """For each feature up to 31 values at which a new bin starts."""
    found = rows.approxQuantile(list(features), [i / QUANTILES for i in range(QUANTILES + 1)], 0.1 / QUANTILES)
    cuts = []
    for values in found:
        starts = sorted(set(values))[1:] or values[:1] or [0.0]
        count = min(len(starts), BINS - 1)
        cuts.append([starts[i * len(starts) // count] for i in range(count)])
    return cuts


class CountedForests:
    """Fits forests of any size on ``rows``, or on all but one of the parts that column ``part`` names.

    ``keys`` identify a row; labels and features must not be null.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, part: str | None = None, seed: int = 42
    ) -> None:
        self.label, self.seed = label, seed
        self.bins = [f"{f}_bin" for f in features]
        splits = [[float("-inf"), *cuts, float("inf")] for cuts in bin_cuts(rows, features)]
        self.binning = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=self.bins)
        binned = self.binning.transform(rows).select(
            (F.col(part) if part else F.lit(0)).alias("part"),
            F.xxhash64(*keys).alias("row"),
            *(F.col(b).cast("tinyint").alias(b) for b in self.bins),
            F.col(label).cast("double").alias(label),
        )
        # Equal rows lie together, so that every later count combines them before its shuffle.
        self.rows = store_table(binned.repartition(*self.bins), "binned-rows")
        self.cells = store_table(
            self.rows.groupBy("part", *self.bins).agg(
                F.count("*").cast("double").alias("weight"), F.avg(label).alias(label), F.var_pop(label).alias("variance")
            ),
            "counted-rows",
        )
        #: Rows of each part.
        self.sizes = {r.part: int(r.n) for r in self.cells.groupBy("part").agg(F.sum("weight").alias("n")).collect()}
        self._samples: dict[int, tuple[DataFrame, set]] = {}
        self._trees: dict[tuple, RandomForestRegressionModel] = {}

    def _sample(self, tree: int) -> tuple[DataFrame, set]:
        """The tree's bootstrap sample of all rows, counted, and the parts that have rows in it."""
        if tree not in self._samples:
            drawn = self.rows.withColumn("weight", bootstrap_weight(tree, self.seed, ["row"])).filter("weight > 0")
            total, weight = F.sum(F.col("weight") * F.col(self.label)), F.sum("weight")
            counted = drawn.groupBy("part", *self.bins).agg(weight.cast("double").alias("weight"), (total / weight).alias(self.label))
            counted = store_table(counted, "bootstrap-sample")
            self._samples[tree] = counted, {r.part for r in counted.select("part").distinct().collect()}
        return self._samples[tree]

    def _tree(self, tree: int, depth: int, left_out: int | None) -> RandomForestRegressionModel:
        if (tree, depth, left_out) not in self._trees:
            sample, parts = self._sample(tree)
            # A sample of very few rows can come out empty; the tree then learns from the rows themselves.
            train = sample if parts - {left_out} else self.cells
            if left_out is not None:
                train = train.filter(F.col("part") != left_out)
            grower = RandomForestRegressor(
                featuresCol="features", labelCol=self.label, weightCol="weight", predictionCol=f"tree_{tree}",
                numTrees=1, maxDepth=depth, seed=self.seed + tree, impurity="variance", maxBins=BINS,
                bootstrap=False, featureSubsetStrategy="onethird", minInstancesPerNode=1,
            )
            self._trees[tree, depth, left_out] = grower.fit(self._assembler().transform(train))
        return self._trees[tree, depth, left_out]

    def _assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=self.bins, outputCol="features")

    def fit(self, trees: int = 10, depth: int = 5, left_out: int | None = None) -> PipelineModel:
        """The forest of all rows, or of those outside part ``left_out``; it adds ``prediction``, the mean of its trees."""
        if not any(n for part, n in self.sizes.items() if part != left_out):
            raise ValueError("no training rows to fit the forest")
        with ThreadPool(PARALLEL_TREES) as pool:
            grow = inheritable_thread_target(self.rows.sparkSession)(lambda tree: self._tree(tree, depth, left_out))
            grown = pool.map(grow, range(trees), chunksize=1)
        answers = [f"tree_{t}" for t in range(trees)]
        mean = SQLTransformer(
            statement=f"SELECT * EXCEPT ({', '.join(['features', *self.bins, *answers])}), "
            f"({' + '.join(answers)}) / {trees} AS prediction FROM __THIS__"
        )
        return PipelineModel(stages=[self.binning, self._assembler(), *grown, mean])

    def squared_error(self, model: PipelineModel, part: int) -> float:
        """Sum of the squared errors over every row of a part; rows with equal bins have the same answer."""
        cells = self.cells.filter(F.col("part") == part).withColumns({"n": F.col("weight"), "mean": F.col(self.label)})
        scored = PipelineModel(stages=model.stages[1:]).transform(cells)
        return scored.agg(F.sum(F.expr("n * (variance + pow(mean - prediction, 2))"))).first()[0]
