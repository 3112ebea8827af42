"""Exact nearest neighbours among binary codes.

A code is cut into segments, and each segment is an index of its own. If two codes
differ in fewer bits than there are segments times (radius + 1), they agree to within
``radius`` bits in one segment at least. So the search looks up each segment of a
query, first as it is and then with one more bit changed each round, and a query is
done as soon as its k-th best verified distance is covered by what was looked up.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sign_code(vector: Column, bits: int = 64) -> Column:
    """The signs of all components as one number, or as an array of 64-bit ones if ``bits``
    is above 64. Missing and NULL components count as 0; a vector of more than ``bits``
    components is an error."""
    words = -(-bits // 64)

    def pack(vectors: pa.Array) -> pa.Array:
        signs = np.zeros((len(vectors), 64 * words), bool)
        for i, v in enumerate(vectors):
            values = v.as_py() or ()
            if len(values) > bits:
                raise ValueError(f"a vector has {len(values)} components, its code only {bits} bits")
            signs[i, :len(values)] = [x is not None and x > 0 for x in values]
        codes = pa.array(np.packbits(signs, axis=1, bitorder="little").ravel().view("<i8"))
        return codes if words == 1 else pa.ListArray.from_arrays(pa.array(range(0, len(codes) + 1, words), pa.int32()), codes)

    return F.arrow_udf(pack, "long" if words == 1 else "array<long>")(vector)


def _words(code: str, bits: int) -> list[Column]:
    """The 64-bit numbers that a code consists of."""
    return [F.col(code)] if bits <= 64 else [F.col(code)[i] for i in range(-(-bits // 64))]


def _segments(code: str, bits: int, count: int) -> Column:
    width, words = bits // count, _words(code, bits)
    return F.array(*[F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(words[i * width // 64], i * width % 64)
                              .bitwiseAND(F.lit((1 << width) - 1)).alias("value")) for i in range(count)])


def _distance(a: str, b: str, bits: int) -> Column:
    return reduce(add, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words(a, bits), _words(b, bits), strict=True)])


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10, bits: int = 64, segments: int = 4) -> DataFrame:
    """The ``k`` nearest ``codes`` of each query: ``query_id``, ``id``, ``distance``, ``rank``.

    Both inputs have ``id`` and a ``code`` of ``bits`` bits, a number or, above 64, an array
    of 64-bit ones; a segment must not cross from one to the next. Ties go to the smaller id, a query
    finds itself if it is among the codes, and with fewer than ``k`` codes all are
    returned. Rows without a code are left out; rows that repeat an id count once for
    each different code. Equal codes are kept as one entry with its ``k`` smallest ids.
    """
    width = bits // segments
    by_code = Window.partitionBy("code").orderBy("id")
    entries = (codes.where("code IS NOT NULL AND id IS NOT NULL").select("id", "code").distinct()
               .withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k)
               .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    index = entries.select("code", F.explode(_segments("code", bits, segments)).alias("at")).select("at.*", F.col("code").alias("found")).checkpoint()
    asked = queries.where("code IS NOT NULL AND id IS NOT NULL").select(F.col("id").alias("query_id"), "code").distinct()
    open_ = asked.select("code").distinct().checkpoint()
    every = codes.where("code IS NOT NULL AND id IS NOT NULL").select("id", "code").distinct().count()
    best, done = None, None
    for radius in range(width + 1):
        flips = F.array(*[F.lit(sum(1 << b for b in c)) for c in combinations(range(width), radius)])
        probes = (open_.select("code", F.explode(_segments("code", bits, segments)).alias("at")).select("code", "at.*")
                  .select("code", "segment", F.explode(F.transform(flips, lambda f: F.col("value").bitwiseXOR(f))).alias("value")))
        found = probes.join(index, ["segment", "value"]).select("code", "found").distinct()
        new = found.withColumn("distance", _distance("code", "found", bits))
        seen = new if best is None else new.union(best.join(open_, "code", "left_semi")).distinct()
        # No more than k different codes can hold the k nearest ids.
        near = Window.partitionBy("code").orderBy("distance", F.col("ids")[0], "found")
        best = (seen.join(entries.select(F.col("code").alias("found"), "ids"), "found")
                .withColumn("place", F.row_number().over(near)).where(F.col("place") <= k)
                .select("code", "found", "distance", F.size("ids").alias("held")))
        within = Window.partitionBy("code").orderBy("distance", "found")
        best = best.withColumn("total", F.sum("held").over(within)).checkpoint()
        covered = segments * (radius + 1) - 1  # every code up to this distance has been found
        ready = best.groupBy("code").agg(F.min(F.when(F.col("total") >= min(k, every), F.col("distance"))).alias("kth")).where(F.col("kth") <= covered)
        best = best.drop("held", "total")
        ended = best.join(ready.select("code"), "code", "left_semi").checkpoint()
        done = ended if done is None else done.union(ended)
        open_ = open_.join(ready, "code", "left_anti").checkpoint()
        if open_.isEmpty():
            break
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    hits = (asked.join(done, "code").join(entries.select(F.col("code").alias("found"), "ids"), "found")
            .select("query_id", "distance", F.explode("ids").alias("id")))
    return (hits.groupBy("query_id", "id").agg(F.min("distance").alias("distance")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "id", "distance", "rank"))
