"""SimHash of sliding word windows (Charikar, STOC 2002) and multi-index keys for Hamming search (Norouzi et al., CVPR
2012), implemented as Spark expressions.

A fingerprint has 60 bits, each the majority vote of that bit across the window's word hashes. Partial bit counts are
computed once per three words, then summed for windows of any size. The counters are packed into longs (SWAR) and
widened from 2 to 4 to 8 bits as the sums grow, so a single addition updates many counters.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.corpus import index_range

TALLY_WORDS = 3
MAX_WIDTH = 48
BLOCKS, BLOCK_BITS = 4, 15
# Masks for the lowest bit of each 2-, 4- and 8-bit counter. The top four bits stay clear to prevent overflow.
PAIR_ONES = 0x0555555555555555
NIBBLE_ONES = 0x0111111111111111
BYTE_ONES = 0x0101010101010101
TALLIES_PER_NIBBLE = 4


def window_fingerprints(
    df: DataFrame, hashes_col: str, window_sizes: Column
) -> DataFrame:
    """Explode each row into sliding windows over its word hashes, adding ``width``, ``start`` and ``fingerprint``.

    ``window_sizes`` is an array of structs with a ``width`` (at most ``MAX_WIDTH``) and a ``stride``. Both must be
    multiples of ``TALLY_WORDS``. A row with fewer than ``width`` words produces no windows of that width.
    """
    bit_counts = F.transform(
        index_range(F.floor(F.size(hashes_col) / TALLY_WORDS)),
        lambda i: _count_bit_votes(F.col(hashes_col), i),
    )
    sized_df = df.withColumn("tallies", F.flatten(bit_counts)).select(
        "*", F.inline(window_sizes)
    )
    last_start = F.size(hashes_col) - F.col("width")
    windows_df = sized_df.withColumn(
        "start",
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start, "stride"))),
    )
    first_group, num_groups = (
        (F.col(name) / TALLY_WORDS).cast("int") for name in ("start", "width")
    )
    window_counts_df = windows_df.withColumn(
        "covered", F.slice("tallies", 2 * first_group + 1, 2 * num_groups)
    )
    fingerprint = _majority_vote(F.col("covered"), F.col("width"))
    return window_counts_df.select(
        *df.columns, "width", "start", fingerprint.alias("fingerprint")
    )


def block_keys(fingerprint: Column, width: Column) -> Column:
    """Return one join key per fingerprint block. Keys from different blocks or window widths never collide."""

    def build_key(block: int) -> Column:
        bits = F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        return bits.bitwiseOR(
            F.shiftleft(width * BLOCKS + block, BLOCK_BITS).cast("long")
        )

    return F.array(*map(build_key, range(BLOCKS)))


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to indexed block keys to find all matches within Hamming distance ``radius``.

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // BLOCKS`` bits in some block.
    """
    flip_counts = range(radius // BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(BLOCK_BITS), count)
    ]


def _sum_masked_bits(values: list[Column], shift: int, mask: int) -> Column:
    return reduce(
        add, (F.shiftright(value, shift).bitwiseAND(mask) for value in values)
    )


def _count_bit_votes(word_hashes: Column, group_index: Column) -> Column:
    """Return packed set-bit counts for a group of three word hashes, one long each for even and odd bit positions."""
    hashes = [
        F.get(word_hashes, group_index * TALLY_WORDS + offset)
        for offset in range(TALLY_WORDS)
    ]
    return F.array(
        _sum_masked_bits(hashes, 0, PAIR_ONES), _sum_masked_bits(hashes, 1, PAIR_ONES)
    )


def _majority_vote(bit_counts: Column, width: Column) -> Column:
    """Reduce a window's bit counts to a fingerprint. The 8-bit counters are biased so a strict majority sets bit 6.

    The result must be non-nullable. Otherwise a join would infer a not-null filter that duplicates the expression,
    making the stage's generated code too large for the JVM to compile.
    """
    bias = (63 - F.shiftright(F.zeroifnull(width), 1)).cast("long") * BYTE_ONES
    bits = []
    for parity in (0, 1):
        pairs = [
            F.zeroifnull(F.get(bit_counts, 2 * i + parity))
            for i in range(MAX_WIDTH // TALLY_WORDS)
        ]
        groups = [
            pairs[start : start + TALLIES_PER_NIBBLE]
            for start in range(0, len(pairs), TALLIES_PER_NIBBLE)
        ]
        for pair_shift in (0, 2):
            nibbles = [
                _sum_masked_bits(group, pair_shift, 3 * NIBBLE_ONES) for group in groups
            ]
            for nibble_shift in (0, 4):
                votes = _sum_masked_bits(nibbles, nibble_shift, 15 * BYTE_ONES) + bias
                bits.append(
                    F.shiftleft(
                        F.shiftright(votes, 6).bitwiseAND(BYTE_ONES),
                        parity + pair_shift + nibble_shift,
                    )
                )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)
