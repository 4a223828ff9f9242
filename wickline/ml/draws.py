"""Random row and feature sampling for training.

Values are drawn from Spark's random number generators in the same order as in `GBTClassifier`, so
a given seed produces the same model in both implementations.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.schemas import FEATURES


def _create_rng(spark: SparkSession, seed: int):
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)


def sample_for_quantiles(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the rows used to estimate bin edges."""
    if share >= 1:
        return df
    spark = df.sparkSession
    sampled_rdd = df._jdf.toJavaRDD().sample(
        False, share, _create_rng(spark, seed).nextInt()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def drawn_rows(
    spark: SparkSession, seed: int, share: float, lines: int, length: int
) -> Broadcast:
    """Broadcast row-sampling bitmasks. Mask r + n selects the rows of block n used in round r."""
    bits = (
        spark.range(0, lines * length, 1, lines)
        .select(F.rand(seed + 1) < share)
        .toArrow()
    )
    packed = np.packbits(bits[0].to_numpy().reshape(lines, length), axis=1)
    return spark.sparkContext.broadcast(packed)


def sample_feature_subsets(
    spark: SparkSession, seed: int, share: float
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive node, using reservoir sampling."""
    seed_rng = getattr(spark._jvm, "java.util.Random")(seed)
    rng = _create_rng(spark, seed)
    subset_size = math.ceil(share * len(FEATURES))
    while True:
        rng.setSeed(seed_rng.nextLong())
        subset = list(range(subset_size))
        for feature in range(subset_size, len(FEATURES)):
            if (index := int(rng.nextDouble() * (feature + 1))) < subset_size:
                subset[index] = feature
        yield subset
