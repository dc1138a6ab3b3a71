import random
from itertools import accumulate

from pyspark.sql import functions as F

from tallyhouse.llm.columns import prefix_sums
from tests.llm.corpus import make_df


def test_prefix_sums_handle_varying_array_lengths(spark):
    rng = random.Random(0)
    arrays = [[rng.randrange(9) for _ in range(size)] for size in range(35)]
    df = make_df(spark, "numbers array<int>", zip(arrays)).select(
        prefix_sums(F.col("numbers"))
    )
    assert [sums for sums, in df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]
