"""Near-duplicate documents by MinHash bands and odd sketches.

1. Every text becomes a set of distinct word shingles, from which 128 MinHash
   samples are drawn. Documents with equal sets are one class from here on.
2. Bands of four samples are keys. A pair of similarity 0.75 shares none of
   the 32 keys in one of 190,000 cases. In every bucket the smallest document
   is the pivot; a pivot's cluster is whatever shares a bucket with it, so two
   documents of one bucket meet in the cluster of its pivot.
3. Members are compared with their pivot and with each other (``clusters``),
   with odd sketches, parity bitmaps of the samples, as the first filter.
4. Links give components; a class hands its component to all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm import shingles
from edlake.llm.clusters import components_of, with_components
from edlake.llm.tables import stored
from edlake.llm.words import word_slices

PERCENT = 75
_SKETCH = "id long, size long, low long, high long, sketch binary, keys array<long>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for at, to, words in word_slices(batch.column(1)):
            values, bounds = shingles.shingle_sets(words)
            sizes = np.diff(bounds)
            samples = shingles.min_hashes(values, bounds)
            keys = shingles.band_keys(samples)
            sketches = np.full(to - at, None, object)
            sketches[sizes > 0] = [x.tobytes() for x in shingles.odd_sketches(samples)]
            sums = shingles.checksums(values, bounds)
            ends = np.zeros(to - at + 1, np.int32)
            ends[1:] = np.cumsum((sizes > 0) * keys.shape[1])
            yield pa.record_batch([
                pa.array(ids[at:to]), pa.array(sizes.astype(np.int64)),
                pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(sketches, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
            ], ["id", "size", "low", "high", "sketch", "keys"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (distinct five-word
    shingles), ``component_id`` (the smallest id reachable over links of at
    least ``percent`` per cent similarity) and ``kept`` (it is the smallest).

    Ids are unique longs. A text of fewer than five words is one shingle; null
    and wordless texts have no shingle, link with nothing and are kept. Equal
    texts always share a component. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")

    classes = sketched.where("size > 0").groupBy("low", "high", "size").agg(F.min("id").alias("id"))
    # The keys of a class are those of its smallest document.
    heads = sketched.where("size > 0").join(classes, "id", "left_semi")
    rows = stored(heads.select("id", F.explode("keys").alias("key")), "bands")
    pivots = rows.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(rows.join(pivots, "key").where("id != pivot").select("pivot", "id").distinct(), "members")

    most = shingles.most_flips(percent / 100)
    joined = components_of(texts, sketched, members, shingles.set_slices, percent, lambda sizes: most)
    return with_components(sketched, classes, joined).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", (F.col("component_id") == F.col("id")).alias("kept"))
