"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (k consecutive tokens) is a closed syncmer if its smallest s-mer is its first or last. Selection depends
only on the k-mer itself, so a passage yields the same anchors in any context, and two texts can be aligned by
the positions of their shared anchors. Every window of k - s consecutive k-mers contains at least one anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thai, Lao, kana and ideographs are written without spaces, so each character is treated as a word.
_UNSPACED = r"\u0E00-\u0EFF\u2E80-\u9FFF"
_SPACED = rf"[^\s{_UNSPACED}]"
# Runs longer than this, such as base64 or minified data, are also split into single characters.
_MAX_WORD_LENGTH = 48
WORDS = rf"(?<!{_SPACED}){_SPACED}{{1,{_MAX_WORD_LENGTH}}}+(?!{_SPACED})|\S"
CHARACTERS = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """An anchor selection scheme that samples about 2 in every ``k - s + 1`` k-mers, ordering s-mers by hash.

    Texts are tokenised with the ``alphabet`` regex, such as :data:`WORDS` or :data:`CHARACTERS`.
    """

    k: int = 6
    s: int = 2
    alphabet: str = WORDS

    def __post_init__(self) -> None:
        if not 0 < self.s <= self.k - 2:
            raise ValueError("s must lie between 1 and k - 2")

    def anchors(self, text: Column) -> Column:
        """Return a struct of two arrays: the anchors' zero-based token ``positions`` and their 32-bit ``hashes``.

        A first or last s-mer wins ties with inner s-mers. Null texts and texts without tokens have no anchors.
        Any other text too short to contain one is hashed whole as its anchor, so different short texts stay distinct.

        Short texts have too few word k-mers to be robust to edits, so character-level closed syncmers are
        appended to their anchors, each at the position of the word in which it starts.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.alphabet), 0
        )
        return _let(
            tokens,
            self._anchors if self.alphabet == CHARACTERS else self._with_characters,
        )

    def _with_characters(self, tokens: Column) -> Column:
        """Add character anchors: all up to the text length that guarantees an anchor, none from three times that.

        In between, they are downsampled by hash. With a hard cutoff, one extra word would change most of the anchors.
        """
        guarantee_length = 2 * self.k - self.s - 1
        sample_threshold = 3 * guarantee_length - F.size(tokens)
        joined_text = F.array_join(tokens, " ")

        def merge_anchors(token_anchors: Column, char_anchors: Column) -> Column:
            pairs = F.arrays_zip(
                char_anchors["positions"].alias("at"),
                char_anchors["hashes"].alias("hash"),
            )
            sampled = F.filter(
                pairs,
                lambda anchor: F.pmod(anchor["hash"], F.lit(2 * guarantee_length))
                < sample_threshold,
            )
            positions = F.transform(
                sampled["at"],
                lambda pos: F.regexp_count(F.left(joined_text, pos + 1), F.lit(" ")),
            )
            return F.struct(
                F.concat(token_anchors["positions"], positions).alias("positions"),
                F.concat(token_anchors["hashes"], sampled["hash"]).alias("hashes"),
            )

        def add_char_anchors(token_anchors: Column) -> Column:
            char_anchors = replace(self, alphabet=CHARACTERS).anchors(joined_text)
            return F.when(
                sample_threshold > 0,
                _let(char_anchors, lambda bound: merge_anchors(token_anchors, bound)),
            ).otherwise(token_anchors)

        return _let(self._anchors(tokens), add_char_anchors)

    def _anchors(self, tokens: Column) -> Column:
        def build_anchors(
            positions: Column, hash_at: Callable[[Column], Column]
        ) -> Column:
            return F.struct(
                positions.alias("positions"),
                F.transform(positions, hash_at).alias("hashes"),
            )

        def find_syncmers(smer_hashes: Column) -> Column:
            covering_offsets = [*range(0, self.k - self.s, self.s), self.k - self.s]
            return _let(
                self._positions(smer_hashes),
                lambda positions: F.when(
                    F.size(positions) > 0,
                    build_anchors(
                        positions,
                        lambda pos: F.hash(
                            *[
                                F.get(smer_hashes, pos + offset)
                                for offset in covering_offsets
                            ]
                        ),
                    ),
                ),
            )

        fallback = build_anchors(
            F.array_repeat(F.lit(0), F.least(F.size(tokens), F.lit(1))),
            lambda _: F.hash(tokens),
        )
        return F.coalesce(
            F.when(F.size(tokens) >= self.k, _let(self._ranks(tokens), find_syncmers)),
            fallback,
        )

    def _ranks(self, tokens: Column) -> Column:
        """Return the hash of every s-mer."""
        first, *rest = [
            F.slice(tokens, 1 + shift, F.size(tokens) - self.s + 1)
            for shift in range(self.s)
        ]
        if not rest:
            return F.transform(first, lambda token: F.xxhash64(token))
        return reduce(
            lambda acc, shifted: F.zip_with(
                acc, shifted, lambda a, b: F.xxhash64(a, b)
            ),
            rest,
            first,
        )

    def _positions(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s
        n_kmers = F.size(smer_hashes) - last_offset

        def get_position_if_closed(edge_min: Column, pos: Column) -> Column:
            # Right-nest the ANDs so that evaluation short-circuits at the first smaller s-mer.
            conditions = [
                edge_min <= F.get(smer_hashes, pos + offset)
                for offset in range(1, last_offset)
            ]
            return F.when(
                reduce(lambda acc, condition: condition & acc, conditions), pos
            )

        edge_mins = F.zip_with(
            F.slice(smer_hashes, 1, n_kmers),
            F.slice(smer_hashes, last_offset + 1, n_kmers),
            lambda a, b: F.least(a, b),
        )
        return F.array_compact(F.transform(edge_mins, get_position_if_closed))


def fingerprint(anchors: Column) -> Column:
    """Concatenate the distinct anchor hashes in order, as eight hex digits each. Equal texts give equal strings."""
    distinct_hashes = F.array_distinct(anchors["hashes"]).cast("array<bigint>")
    return F.array_join(
        F.transform(
            distinct_hashes, lambda value: F.lpad(F.hex(value + 2**31), 8, "0")
        ),
        "",
    )


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors, ignoring positions. Two empty texts score 1.0."""
    n_total = F.size(F.array_distinct(anchors["hashes"])) + F.size(
        F.array_distinct(other_anchors["hashes"])
    )
    n_shared = F.size(F.array_intersect(anchors["hashes"], other_anchors["hashes"]))
    return _let(
        n_shared,
        lambda shared: F.coalesce(F.try_divide(shared, n_total - shared), F.lit(1.0)),
    )


def fingerprint_documents(
    documents: DataFrame, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and ``fingerprint`` for every row, including duplicates and null IDs.

    Requires no shuffle. Null or empty text gets an empty fingerprint, and fingerprint length grows with text
    length. Other columns are ignored, and empty input produces an empty result.
    """
    anchors_df = documents.select(
        "doc_id", scheme.anchors(F.col("text")).alias("anchors")
    )
    return anchors_df.withColumn("fingerprint", fingerprint(F.col("anchors")))


def aligned_passages(pairs_df: DataFrame, min_anchors: int = 2) -> DataFrame:
    """Find matching passages in text pairs, given ``doc_id``, ``anchors``, ``other_id`` and ``other_anchors``.

    Anchors with exactly one position in each text are grouped by ``shift``, the second position minus the first.
    Returns both IDs and each shift with at least ``min_anchors`` anchors, along with ``n_anchors`` and the
    ``first_anchor`` and ``last_anchor`` positions in the first text. Duplicate pairs are counted once.
    """
    sides_df = pairs_df.select(
        "doc_id",
        "other_id",
        F.posexplode(F.array("anchors", "other_anchors")).alias("side", "all"),
    )
    exploded_df = sides_df.select(
        "doc_id",
        "other_id",
        "side",
        F.inline(F.arrays_zip("all.positions", "all.hashes")),
    )
    left_pos, right_pos = (
        F.when(F.col("side") == side, F.col("positions")) for side in (0, 1)
    )
    shifts_df = exploded_df.groupBy("doc_id", "other_id", "hashes").agg(
        F.min(left_pos).alias("position"),
        (F.min(right_pos) - F.min(left_pos)).alias("shift"),
        (
            (F.min(left_pos) == F.max(left_pos))
            & (F.min(right_pos) == F.max(right_pos))
        ).alias("unique"),
    )
    grouped_by_shift = shifts_df.filter("unique").groupBy("doc_id", "other_id", "shift")
    return grouped_by_shift.agg(
        F.count("*").alias("n_anchors"),
        F.min("position").alias("first_anchor"),
        F.max("position").alias("last_anchor"),
    ).filter(F.col("n_anchors") >= min_anchors)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
