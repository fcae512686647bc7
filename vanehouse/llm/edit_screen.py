"""Prune dissimilar line pairs using a bit-parallel lower bound on their edit distance.

Chunks of one line are aligned with the other at every offset reachable within the edit budget. The
chunks don't overlap, so the sum of their minimum edit counts cannot exceed the full edit distance.
Each alignment step updates 62 positions at once (Myers, "A Fast Bit-Vector Algorithm for
Approximate String Matching Based on Dynamic Programming", 1999).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
)

# Characters per chunk. Two chunks form a window, whose bit vectors add without bigint overflow.
_CHUNK_LENGTH = 31
_WINDOW_MASK = 4**_CHUNK_LENGTH - 1
# Characters are compared by their low bits. A collision can only lower the bound.
_BIT_PLANES = range(5)
# Approximate edits needed to align a chunk of prose with unrelated text (a slight underestimate).
_EDITS_PER_CHUNK = 14
_STEPS_PER_METHOD = 7


def pack_bit_planes(lines: DataFrame) -> DataFrame:
    """Encode each line's ``spelling`` as bit planes, returning ``node``, ``length`` and ``planes``.

    For each chunk in order and each low bit, one integer packs that bit of every character.
    """
    chunks = regexp_extract_all("spelling", lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    planes = [F.expr(f"bit_or(((code >> {bit}) & 1) << at)") for bit in _BIT_PLANES]
    sorted_chunks = sort_array(collect_list(struct("number", "planes")))
    return (
        lines.repartition("node")
        .select("node", "length", posexplode(chunks).alias("number", "piece"))
        .select("*", posexplode(split("piece", "")).alias("at", "character"))
        .withColumn("code", F.ascii("character"))
        .groupBy("node", "length", "number")
        .agg(array(*planes).alias("planes"))
        .groupBy("node", "length")
        .agg(flatten(sorted_chunks["planes"]).alias("planes"))
    )


def filter_candidate_pairs(
    pairs: DataFrame, packed_lines: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct node pairs (``one``, ``other``) that pass the lower-bound check.

    ``packed_lines`` comes from :func:`pack_bit_planes`. Every pair with an edit similarity of at
    least ``percent`` is retained. Chunks are sampled alternately from both ends of a line, using
    only as many as are needed to reject unrelated lines.
    """

    def chunk_index_sql(position: str, length: str) -> str:
        return (
            f"int((greatest(least({position}, {length}), 1) - 1) DIV {_CHUNK_LENGTH})"
        )

    num_chunks = f"{chunk_index_sql('a_length', 'a_length')} + 1"
    num_sampled = f"least(pieces, int(allowed DIV {_EDITS_PER_CHUNK}) + 2)"
    # Shifting a chunk must leave enough of the edit budget for the remaining length difference.
    first_chunk = chunk_index_sql(
        "ending - (allowed + a_length - b_length) DIV 2", "b_length"
    )
    last_chunk = chunk_index_sql(
        "ending + (allowed + b_length - a_length) DIV 2", "b_length"
    )
    windows = (
        pairs.join(packed_lines.toDF("one", "a_length", "a"), "one")
        .join(packed_lines.toDF("other", "b_length", "b"), "other")
        .selectExpr(
            "*", f"greatest(a_length, b_length) * {100 - percent} DIV 100 AS allowed"
        )
        .filter("abs(a_length - b_length) <= allowed")
        .selectExpr("*", f"{num_chunks} AS pieces")
        .selectExpr("*", f"explode(sequence(0, {num_sampled} - 1)) AS turn")
        .selectExpr(
            "*", "if(turn % 2 = 0, turn >> 1, pieces - 1 - (turn >> 1)) AS piece"
        )
        .selectExpr(
            "*", f"greatest((piece + 1) * {_CHUNK_LENGTH} - a_length, 0) AS padding"
        )
        .selectExpr("*", f"(piece + 1) * {_CHUNK_LENGTH} - padding AS ending")
        .selectExpr("*", f"explode(sequence({first_chunk}, {last_chunk})) AS target")
    )
    pair_cols = [*pairs.columns, "allowed"]
    return (
        _compute_chunk_edits(windows, [*pair_cols, "piece", "padding"])
        .groupBy(*pair_cols, "piece")
        .agg(F.expr("greatest(min(edits - padding), 0) AS edits"))
        .groupBy(*pair_cols)
        .agg(F.sum("edits").alias("edits"))
        .filter("edits <= allowed")
        .select(*pairs.columns)
    )


def _compute_chunk_edits(windows: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return ``keep_cols`` and the minimum ``edits`` for a match of ``piece`` ending in ``target``.

    ``piece`` indexes a chunk of ``a``. ``target`` indexes a chunk of ``b`` that forms a window with
    the preceding chunk; edits before the window cost nothing. The bit vectors ``rises`` and
    ``falls`` mark where ending one position later increases or decreases the distance by one.
    """

    def plane_sql(column: str, chunk_index: str, bit: int) -> str:
        return f"bigint(coalesce(get({column}, ({chunk_index}) * {len(_BIT_PLANES)} + {bit}), 0))"

    def match_mask_sql(i: int) -> str:
        diffs = (
            f"(theirs{bit} ^ shiftright(ours{bit} << {63 - i}, 63))"
            for bit in _BIT_PLANES
        )
        return f"~({' | '.join(diffs)}) AS equal"

    planes = {f"ours{bit}": plane_sql("a", "piece", bit) for bit in _BIT_PLANES}
    for bit in _BIT_PLANES:
        previous = plane_sql("b", "target - 1", bit)
        target = plane_sql("b", "target", bit)
        planes[f"theirs{bit}"] = f"{previous} | ({target} << {_CHUNK_LENGTH})"
    df = windows.selectExpr(
        *keep_cols, *(f"{expr} AS {name}" for name, expr in planes.items())
    )
    df = df.selectExpr("*", "0L AS rises", "0L AS falls", match_mask_sql(0))

    diag = "(((equal & rises) + rises) ^ rises) | equal | falls"
    shifted_pos = "((falls | ~(level | rises)) << 1)"
    pos_delta = (
        f"(((rises & level) << 1) | ~(level | {shifted_pos})) & {_WINDOW_MASK} AS rises"
    )
    neg_delta = f"{shifted_pos} & level AS falls"
    for step in range(1, _CHUNK_LENGTH + 1):
        # explode starts a new codegen method; the JVM only JIT-compiles short methods.
        expr = (
            diag
            if (_CHUNK_LENGTH - step) % _STEPS_PER_METHOD
            else f"explode(array({diag}))"
        )
        df = df.selectExpr("*", f"{expr} AS level")
        df = df.selectExpr(
            *keep_cols, *planes, pos_delta, neg_delta, match_mask_sql(step)
        )
    edits_sql = ", ".join(
        f"bit_count(rises & {2**end - 1}) - bit_count(falls & {2**end - 1})"
        for end in range(_CHUNK_LENGTH + 1, 2 * _CHUNK_LENGTH + 1)
    )
    return df.selectExpr(*keep_cols, f"least({edits_sql}) AS edits")
