"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

Common words such as articles occur all through running prose, but hardly in menus and banners. Each
such *anchor* and the chain of content words after it is one signature, and a document's fingerprint
is the set of them. Two sets can only be alike if their lengths are, so lengths are cut into
partitions, and a set is compared with none beyond its own partition and the next.

Everything is done with built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.documents import null_to_empty
from obsflow.llm.expressions import let, indexes_where
from obsflow.llm.staging import staged
from obsflow.operators.skew import salted_join

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was were be been has have had do does did can will".split(),
    *"der die das den dem des ein eine ist sind hat wird".split(),
    *"le la les un une du est sont ont".split(),
    *"el los las una es son ha".split(),
)
# Their commonest conjunctions, prepositions and pronouns, which chains pass over as they do over anchors.
STOPWORDS = (
    *"and or of to in on at by for from with as that this it not".split(),
    *"und oder von zu im auf mit für sich nicht".split(),
    *"et ou de à au en dans sur par pour avec que qui pas".split(),
    *"y o del al con por para se no".split(),
)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """A signature is an anchor and ``chain`` content words after it, every ``distance``-th one."""

    anchors: tuple[str, ...] = ANCHORS
    fillers: tuple[str, ...] = STOPWORDS
    chain: int = 2
    distance: int = 1
    # So many words in a row without an anchor, a long sentence's worth, get signatures of their own.
    stretch: int = 25

    def signatures(self, text: Column | str) -> Column:
        """The sorted, distinct 64-bit hashes of the signatures of a whole text.

        Words are runs of letters and digits, in lower case. The text's start counts as an anchor, and
        a chain ends where the text does. A chain also starts at every content word of a text without
        any anchor, and of each run of ``stretch`` or more words without one, so that a stray anchor
        does not hide the words around it. A text without a word, like a null or empty one, has the
        single signature of its characters.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        hashes = let(
            words, lambda found: F.when(F.size(found) > 0, self._chains(found))
        )
        return F.sort_array(
            F.array_distinct(
                F.coalesce(hashes, F.array(F.xxhash64(null_to_empty(text))))
            )
        )

    def _chains(self, words: Column) -> Column:
        common = sorted({*self.anchors, *self.fillers})

        def chains(stops: Column, content: Column) -> Column:
            def signature(anchor: Column, first: Column) -> Column:
                links = [
                    F.get(content, first + link * self.distance - 1)
                    for link in range(1, self.chain + 1)
                ]
                return F.xxhash64(anchor, *links)

            def spot(position: Column, first: Column) -> Column:
                return F.struct(position.alias("position"), first.alias("first"))

            def at_stop(position: Column, stops_before: Column) -> Column:
                return F.when(
                    words[position].isin(*self.anchors),
                    spot(position, position - stops_before),
                )

            def at_and_between(spots: Column) -> Column:
                def between(before: Column, after: Column) -> Column:
                    bare = (after["position"] - before["position"] > self.stretch) | (
                        F.size(spots) == 0
                    )
                    indexes = F.sequence(before["first"], after["first"] - 1)
                    everywhere = F.transform(
                        indexes, lambda index: signature(content[index], index + 1)
                    )
                    return F.when(bare & (after["first"] > before["first"]), everywhere)

                start = F.array(spot(F.lit(-1), F.lit(0)))
                end = F.array(spot(F.size(words), F.size(content)))
                stretches = F.zip_with(
                    F.concat(start, spots), F.concat(spots, end), between
                )
                anchored = F.transform(
                    spots, lambda one: signature(words[one["position"]], one["first"])
                )
                return F.concat(anchored, F.flatten(F.array_compact(stretches)))

            opening = F.array(signature(words[0], F.lit(0)))
            return F.concat(
                opening,
                let(F.array_compact(F.transform(stops, at_stop)), at_and_between),
            )

        stops = indexes_where(words, lambda word, _: word.isin(common))
        content = F.filter(words, lambda word: ~word.isin(common))
        return let(
            stops,
            lambda bound_stops: let(
                content, lambda bound_content: chains(bound_stops, bound_content)
            ),
        )


def with_signatures(
    docs: DataFrame, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add ``signatures``, which depend on the text alone and are never empty.

    Repeated rows stay repeated and no rows give no rows. Other columns pass through, unless named
    like the result. Nothing is shuffled.
    """
    return docs.withColumn("signatures", spots.signatures("text"))


def signatures_to_hex(signatures: Column) -> Column:
    """A set of signatures as sixteen hexadecimal digits each."""
    return F.array_join(
        F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Lengths whose partitions are not neighbours are too different for a likeness of ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return F.floor(F.log(length) / (1e-6 - math.log(threshold)))


def likeness(first: Column, second: Column, threshold: float) -> Column:
    """The Jaccard similarity of two sets; or 0, without a look at them, if their lengths rule out ``threshold``."""
    shorter = F.least(F.size(first), F.size(second))
    longer = F.greatest(F.size(first), F.size(second))
    neighbours = (
        length_partition(longer, threshold) - length_partition(shorter, threshold) <= 1
    )
    jaccard = let(
        F.size(F.array_intersect(first, second)),
        lambda shared: shared / (shorter + longer - shared),
    )
    return F.when(neighbours & (shorter / longer >= threshold), jaccard).otherwise(0.0)


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Find all fingerprints with a likeness of ``threshold`` or more. Returns members and links.

    Members are every row's ``doc_id`` with its ``fingerprint_id``; a group of copies has one id and is
    compared once. Links are ``first_id, second_id, likeness``, once for each pair of different
    fingerprints. Sets meet only in neighbouring length partitions, and only through a signature among
    the rarest few of both, of which any two sets that are alike enough share one.
    """
    identity = F.sha2(signatures_to_hex(F.col("signatures")), 256).alias(
        "fingerprint_id"
    )
    signed = staged(
        with_signatures(docs.select("doc_id", "text"), spots).select(
            "doc_id", identity, "signatures"
        )
    )
    sets = staged(
        signed.select(F.col("fingerprint_id").alias("id"), "signatures").distinct()
    )
    index = staged(_select_prefix_signatures(sets, threshold))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "signature", "partition", F.struct("length", "id", "rest").alias(name)
        )

    probes = index.withColumn(
        "partition", F.explode(F.array("partition", F.col("partition") + 1))
    )
    met = salted_join(side(probes, "a"), side(index, "b"), ["signature", "partition"])
    at_best = F.least("a.rest", "b.rest")
    hopeful = at_best / (F.col("a.length") + F.col("b.length") - at_best) >= threshold
    met = met.where((F.col("a") < F.col("b")) & hopeful)
    pairs = met.selectExpr("a.id AS first_id", "b.id AS second_id").distinct()
    pairs = pairs.join(sets.toDF("first_id", "first"), "first_id").join(
        sets.toDF("second_id", "second"), "second_id"
    )
    links = pairs.select(
        "first_id",
        "second_id",
        likeness(F.col("first"), F.col("second"), threshold).alias("likeness"),
    )
    return signed.drop("signatures"), links.where(F.col("likeness") >= threshold)


def _select_prefix_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set's signatures from the rarest on, for as long as the ``rest`` could still reach the threshold."""
    postings = sets.select("id", F.explode("signatures").alias("signature"))
    counted = postings.join(staged(postings.groupBy("signature").count()), "signature")
    ordered = counted.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ordered")
    )
    ranked = ordered.select(
        "id",
        F.size("ordered").alias("length"),
        F.posexplode("ordered").alias("rank", "entry"),
    )
    rest = (F.col("length") - F.col("rank")).alias("rest")
    return ranked.where(
        (rest / F.col("length") >= threshold) & (F.col("entry.count") > 1)
    ).select(
        "id",
        "length",
        "entry.signature",
        rest,
        length_partition(F.col("length"), threshold).alias("partition"),
    )
