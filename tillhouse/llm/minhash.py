"""Linking similar paragraphs: MinHash bands propose, and the exact Jaccard similarity decides.

Paragraphs with an equal band share a bucket. One task compares the members of an ordinary bucket with
each other. A crowded bucket is never gathered: its members are compared with one pivot, those that a
count of their shingles rules out leave, and the comparisons still open are cut into tiles of bounded
size. Both ways connect every similar pair of a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import map_texts, make_text_udf
from tillhouse.llm.links import EDGE_SCHEMA, spanning_edges, union_components
from tillhouse.llm.words import (
    to_list_array,
    count_pairs,
    ranges,
    mix64,
    shingles,
    split_words,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MAX_HASHES = 48

# A bucket counts as crowded if a hash sample finds this many members, as it would in one of `block_size`.
_MEMBER_SAMPLE_SIZE = 8
_COLUMN_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class LshConfig:
    """What counts as similar, and how surely it is found.

    Attributes:
        recall: Chance that a pair of just this similarity shares a band. More similar pairs fare better.
        block_size: Paragraphs on one side of a tile. It doesn't change the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    block_size: int = 500

    def shape(self) -> tuple[int, int]:
        """Bands and hashes per band: the widest bands, which propose the fewest pairs, that reach the recall."""
        for width in range(MAX_HASHES, 0, -1):
            for bands in range(1, MAX_HASHES // width + 1):
                if 1 - (1 - self.similarity**width) ** bands >= self.recall:
                    return bands, width
        raise ValueError(
            f"{MAX_HASHES} hashes can't find similarity {self.similarity} with recall {self.recall}"
        )

    def is_similar(self, shared, size, other_size):
        """Whether sets of these sizes, in columns or arrays, are similar with `shared` elements in common."""
        return shared + 1e-9 >= self.similarity * (size + other_size - shared)

    def band_keys(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """One row of bucket keys for each range of words, none of which is shorter than a shingle."""
        bands, width = self.shape()
        counts = ends - starts - self.shingle_words + 1
        values = shingles(word_hashes, self.shingle_words)[
            ranges(starts, counts)
        ].astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, bands * width + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(starts), 1))
        for number, multiplier in enumerate(multipliers):
            least = np.minimum.reduceat(values * multiplier, np.cumsum(counts) - counts)
            keys[:, number % bands] = mix64(keys[:, number % bands]) + least
        return keys


def find_bucket_collisions(
    paragraphs: DataFrame, banding: LshConfig, folder: str
) -> DataFrame:
    """`bucket`, `node` and `crowded` for the buckets with several nodes, from rows of `node` and `bands`."""

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("bands").alias("bucket"), "node")

    sampled = paragraphs.where(
        F.pmod("node", math.ceil(banding.block_size / _MEMBER_SAMPLE_SIZE)) == 0
    )
    sizes = keyed(sampled.dropDuplicates(["node"])).groupBy("bucket").count()
    crowded = materialize(
        sizes.where(F.col("count") >= _MEMBER_SAMPLE_SIZE).select("bucket"), folder
    )
    ordinary = (
        lookup(
            keyed(paragraphs.dropDuplicates(["node"])), crowded, ["bucket"], "left_anti"
        )
        .withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .where("size > 1")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    # Close copies collide in most of their bands, and need comparing only once.
    ordinary = (
        ordinary.select("nodes")
        .distinct()
        .select(F.xxhash64("nodes"), F.explode("nodes"), F.lit(False))
    )
    in_crowds = lookup(keyed(paragraphs), crowded, ["bucket"], "left_semi").distinct()
    return materialize(
        in_crowds.withColumn("crowded", F.lit(True)).union(ordinary), folder
    )


def find_verified_edges(
    collisions: DataFrame, texts: DataFrame, banding: LshConfig, folder: str
) -> DataFrame:
    """Links that connect all similar nodes with a common bucket. `texts` has their `node` and `text`."""
    judged = materialize(
        _compare_to_pivots(collisions.where("crowded"), texts, banding, folder), folder
    )
    tiles = (
        collisions.where("NOT crowded")
        .select("bucket", "node")
        .union(_build_candidate_tiles(judged, banding.block_size))
    )
    return (
        tiles.join(texts.hint("merge"), "node")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("node", "text")).alias("members"))
        .mapInArrow(partial(_find_edges_in_batches, banding=banding), EDGE_SCHEMA)
        .union(judged.where("linked").select("node", "pivot"))
    )


def _compare_to_pivots(
    crowds: DataFrame, texts: DataFrame, banding: LshConfig, folder: str
) -> DataFrame:
    """The members that could be similar to any other, and whether they are `linked` to the smallest."""
    to_sets = make_text_udf(
        partial(_shingle_lists, length=banding.shingle_words), "array<long>"
    )
    texts = materialize(texts.join(crowds, "node", "left_semi"), folder)
    sets = texts.select("node", to_sets(F.col("text")).alias("shingles")).withColumn(
        "size", F.size("shingles")
    )
    members = crowds.join(sets, "node")
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("size", "node", "shingles")).alias("smallest")
    )
    unshared = (
        map_texts(
            texts,
            partial(_count_shingle_frequencies, length=banding.shingle_words),
            "shingle long, node long, holders long",
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    least_size = F.col("smallest.size")
    with_pivot = F.size(F.array_intersect("shingles", "smallest.shingles"))
    return (
        lookup(
            members.join(unshared, "node", "left").fillna(0, "unshared"),
            materialize(pivots, folder),
            ["bucket"],
        )
        .where(
            banding.is_similar(
                size - F.col("unshared"),
                size,
                F.greatest(least_size, size - F.col("unshared")),
            )
        )
        .withColumns(
            {
                "pivot": F.col("smallest.node"),
                "linked": banding.is_similar(with_pivot, size, least_size),
            }
        )
        .where("node != pivot")
        .select("bucket", "node", "pivot", "linked")
    )


def _build_candidate_tiles(judged: DataFrame, block_size: int) -> DataFrame:
    """`bucket` and `node` of the tiles that pair each block of unlinked members with every block."""
    blocks = judged.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("linked")) / block_size).alias("outer"),
        F.ceil(F.count_if("linked") / block_size).alias("inner"),
    )
    linked = F.col("linked")
    outer = F.col("outer")
    inner = F.col("inner")
    block = F.when(linked, outer + F.pmod("node", inner)).otherwise(
        F.pmod("node", outer)
    )
    partners = F.sequence(F.lit(0), F.when(linked, outer).otherwise(outer + inner) - 1)
    return (
        lookup(judged, blocks.where(outer > 0), ["bucket"])
        .select(
            "bucket", "node", block.alias("block"), F.explode(partners).alias("partner")
        )
        .select(
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
            "node",
        )
    )


def _shingle_sets(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a text's number and a shingle's number, and the shingles' hashes."""
    words = split_words(texts)
    hashes = shingles(words.hashes, length)
    owners = words.owners[: len(hashes)]
    within = owners == words.owners[length - 1 :]
    distinct, numbers = np.unique(hashes[within], return_inverse=True)
    return *count_pairs(owners[within], numbers)[:2], distinct


def _shingle_lists(texts: pa.Array, length: int) -> pa.Array:
    owners, numbers, hashes = _shingle_sets(texts, length)
    return to_list_array(owners, hashes[numbers].view(np.int64), len(texts))


def _count_shingle_frequencies(batch: pa.RecordBatch, length: int) -> dict:
    """Each shingle of a batch once, with the number of nodes that have it and one of them."""
    owners, numbers, hashes = _shingle_sets(batch["text"], length)
    _, firsts, holders = np.unique(numbers, return_index=True, return_counts=True)
    return {
        "shingle": hashes.view(np.int64),
        "node": batch["node"].take(owners[firsts]),
        "holders": holders,
    }


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], banding: LshConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            _find_tile_edges(members.values, banding) for members in batch["members"]
        ]
        yield from pa.Table.from_batches(links).combine_chunks().to_batches()


def _find_tile_edges(members: pa.StructArray, banding: LshConfig) -> pa.RecordBatch:
    """Count the shingles that members share, as a product of their incidence matrix with itself."""
    count = len(members)
    owners, numbers, _ = _shingle_sets(members.field("text"), banding.shingle_words)
    sizes = np.bincount(owners, minlength=count)
    is_shared = np.bincount(numbers) > 1
    owners = owners[is_shared[numbers]]
    columns = (np.cumsum(is_shared) - 1)[numbers[is_shared[numbers]]]
    shared = np.zeros((count, count))
    width = int(is_shared.sum())
    for first in range(0, width, _COLUMN_CHUNK_SIZE):
        inside = (columns >= first) & (columns < first + _COLUMN_CHUNK_SIZE)
        incidence = np.zeros(
            (count, min(width - first, _COLUMN_CHUNK_SIZE)), np.float32
        )
        incidence[owners[inside], columns[inside] - first] = 1
        shared += incidence @ incidence.T
    roots = np.arange(count)
    union_components(
        roots, *np.nonzero(banding.is_similar(shared, sizes, sizes[:, None]))
    )
    return spanning_edges(members.field("node").to_numpy(), roots)
