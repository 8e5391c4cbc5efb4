"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose but rare in menus and advertisements, so the content words that
follow them represent a page's main content rather than its boilerplate. Implemented with DataFrame
operations only.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.functions.columns import bind_once
from loadbay.llm.batches import text_or_empty
from loadbay.llm.linking import BucketLinker
from loadbay.workspace import new_folder, scratch_folder, stage

# Articles and auxiliary verbs of English, French, German and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had will
    le la les un une des est sont
    der die das den dem ein eine ist sind
    el los las una es son
    """.split())
# Other function words of those languages, skipped when building chains.
STOPWORDS = tuple("""
    and as at by for from in it not of on or that this to with
    au dans de du en et il ne par pas pour que qui sur
    als auf für im mit nicht sich und von zu
    al con del no para por se su y
    """.split())

_BITMAP_WORDS = 8
# Loosens the pruning bounds so that floating-point rounding never drops a matching pair.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Matches texts whose spot signature sets have a Jaccard similarity >= ``threshold``.

    A signature is an anchor followed by ``chain_length`` content words at a stride of ``distance``.
    """

    anchors: tuple[str, ...] = ANCHORS
    stopwords: tuple[str, ...] = STOPWORDS
    chain_length: int = 3
    distance: int = 2
    threshold: float = 0.75

    def signatures(self, text: str | Column = "text") -> Column:
        """Return the sorted, distinct signature hashes of the full text.

        Words are lowercased runs of letters and digits. The first content word is also treated as
        an anchor; if no anchor has a chain, every content word is. A text without content words
        uses its own hash as its only signature, so the result is never empty. Null is treated as
        an empty string.
        """
        text = text_or_empty(text)
        skip_words = ["", *sorted(set(self.stopwords) - set(self.anchors))]
        words = split(lower(text), r"[^\p{L}\p{M}\p{N}]+")
        words = F.filter(words, lambda word: ~word.isin(skip_words))

        def build_chains(words: Column) -> Column:
            content = F.filter(words, lambda word: ~word.isin(*self.anchors))
            return bind_once(content, lambda content: self._chains(words, content))

        chains = coalesce(bind_once(words, build_chains), array(xxhash64(text)))
        return sort_array(array_distinct(chains))

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``signatures`` for every row, without a shuffle."""
        return docs.select("doc_id", self.signatures().alias("signatures"))

    def partition(self, size: Column) -> Column:
        """Map a set size to a partition. Matching sets fall in the same or adjacent partitions."""
        return floor(F.log(size) / (_EPSILON - log(self.threshold)))

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two sets match, skipping the intersection if their sizes rule it out."""
        sizes = F.size(left), F.size(right)
        min_size = least(*sizes)
        max_size = greatest(*sizes)
        return (min_size / max_size >= self.threshold) & (
            jaccard(left, right) >= self.threshold
        )

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_signatures``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the minimum id in the connected component. Sets are compared only if
        they have similar sizes, share one of their rarest signatures and pass a bitmap filter.
        This pruning has no false negatives. Identical sets are deduplicated before the search.

        Texts without content words match only identical texts. Rows with a null id match nothing
        and are kept. Duplicate rows get the same result; different texts with the same id may merge
        their components. Empty input returns an empty DataFrame. Other columns are ignored.
        """
        spark = docs.sparkSession
        with scratch_folder(spark, "spot-signatures") as folder:
            fingerprints = stage(self.fingerprints(docs), folder)
            eligible = fingerprints.where("doc_id IS NOT NULL")
            sets = stage(
                eligible.groupBy("signatures").agg(F.min("doc_id").alias("id")), folder
            )
            entries = stage(self._index_entries(sets, folder), folder)
            indexed = sets.toDF("content", "id").join(entries, "id", "left_semi")
            indexed = stage(
                indexed.withColumn("sketch", _build_sketch(col("content"))), folder
            )
            groups = BucketLinker(
                _jaccard_upper_bound, self.threshold - _EPSILON, self.matches
            ).groups(
                entries,
                indexed.drop("content"),
                lambda _: indexed.drop("sketch"),
                folder,
            )
            min_id = coalesce("component_id", "id").alias("smallest")
            components = sets.join(groups, "id", "left").select("signatures", min_id)
            component_id = when(col("doc_id").isNotNull(), col("smallest"))
            result = fingerprints.join(components, "signatures", "left").select(
                "doc_id",
                F.size("signatures").alias("n_signatures"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
            return stage(result, new_folder(spark, "spot-groups"))

    def _index_entries(self, sets: DataFrame, folder: str) -> DataFrame:
        """Index each set by its rarest signatures, in its own size partition and the next.

        Uses prefix filtering: a match must share at least ``min_overlap`` signatures, so dropping
        the ``min_overlap - 1`` most frequent ones still leaves the rarest shared signature.
        Signatures that occur only once are not indexed.
        """
        postings = sets.withColumn("size", F.size("signatures")).select(
            "id", "size", explode("signatures").alias("signature")
        )
        shared_counts = stage(
            postings.groupBy("signature").count().where("count > 1"), folder
        )
        by_frequency = sort_array(collect_list(struct("count", "signature"))).alias(
            "shared"
        )
        min_overlap = ceil(col("size") * self.threshold - _EPSILON).cast("int")
        prefix = F.slice(
            "shared.signature", 1, greatest(F.size("shared") - min_overlap + 1, lit(0))
        )
        partition = self.partition(col("size"))
        return (
            postings.join(shared_counts, "signature")
            .groupBy("id", "size")
            .agg(by_frequency)
            .select("id", "size", explode(prefix).alias("signature"))
            .select(
                "id",
                "signature",
                explode(array(partition, partition + 1)).alias("partition"),
            )
            .select("id", xxhash64("signature", "partition").alias("bucket"))
        )

    def _chains(self, words: Column, content: Column) -> Column:
        """Hash the chain after each anchor. ``content`` is ``words`` without the anchors."""

        def hash_chain(anchor: Column, offset: Column) -> Column:
            steps = range(1, self.chain_length + 1)
            chain_words = (
                get(content, offset + step * self.distance - 1) for step in steps
            )
            return xxhash64(anchor, *chain_words)

        def position_if_anchor(word: Column, pos: Column) -> Column:
            return when(word.isin(*self.anchors), pos).otherwise(-1)

        def build_signatures(spots: Column) -> Column:
            hashes = transform(spots, lambda pos, i: hash_chain(words[pos], pos - i))
            extra_anchors = when(F.size(spots) > 0, F.slice(content, 1, 1)).otherwise(
                content
            )
            return concat(
                hashes,
                transform(extra_anchors, lambda word, i: hash_chain(word, i + 1)),
            )

        # Anchor i is preceded by i anchors, so the other pos - i preceding words are content words.
        positions = array_remove(transform(words, position_if_anchor), -1)
        spots = F.filter(
            positions, lambda pos, i: pos - i + self.distance <= F.size(content)
        )
        return when(F.size(content) > 0, bind_once(spots, build_signatures))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    overlap = F.size(array_intersect(left, right))
    return bind_once(
        overlap, lambda overlap: overlap / (F.size(left) + F.size(right) - overlap)
    )


def signatures_to_hex(signatures: str | Column) -> Column:
    """Encode a signature set as a hex string with 16 digits per signature."""
    return array_join(transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "")


def _build_sketch(signatures: Column) -> Column:
    """Return a set's size, followed by a bitmap in which each signature toggles one bit."""

    def build_word(word_index: int) -> Column:
        def toggle_bit(acc: Column, sig: Column) -> Column:
            bit = call_function(
                "shiftleft", lit(1).cast("bigint"), pmod(sig, 64).cast("int")
            )
            is_in_word = pmod(shiftright(sig, 6), _BITMAP_WORDS) == word_index
            return when(is_in_word, acc.bitwiseXOR(bit)).otherwise(acc)

        return aggregate(signatures, lit(0).cast("bigint"), toggle_bit)

    return array(
        F.size(signatures).cast("bigint"), *map(build_word, range(_BITMAP_WORDS))
    )


def _jaccard_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the Jaccard similarity of two sets, given their sketches.

    The symmetric difference is at least as large as both the difference in set sizes and the
    Hamming distance between the bitmaps.
    """
    hamming = sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(1, _BITMAP_WORDS + 1)
    )
    min_diff = greatest(hamming, F.abs(left[0] - right[0]))
    return (left[0] + right[0] - min_diff) / (left[0] + right[0] + min_diff)
